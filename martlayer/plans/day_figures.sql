-- Orders and payments of each day from {first} to {last} as seen 1 to 3 days later.
-- Needs a relation `seen`: the order grain as of each load day `cut`.
WITH asked AS (
  SELECT strftime(d, '%Y-%m-%d') AS stat_day, CAST(n AS INTEGER) AS day_offset,
    strftime(d + to_days(CAST(n - 1 AS INTEGER)), '%Y-%m-%d') AS cut
  FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d), range(1, 4) r(n)
),
figures AS (
  SELECT stat_day, day_offset,
    COUNT(*) FILTER (starts_with(create_time, stat_day)) AS order_ct,
    CAST(COALESCE(SUM(order_total_amount) FILTER (starts_with(create_time, stat_day)), 0) AS DECIMAL(20,2)) AS order_amount,
    COUNT(*) FILTER (starts_with(payment_time, stat_day)) AS pay_ct,
    CAST(COALESCE(SUM(order_pay_amount) FILTER (starts_with(payment_time, stat_day)), 0) AS DECIMAL(20,2)) AS pay_amount
  FROM asked LEFT JOIN seen USING (cut) GROUP BY stat_day, day_offset
)
SELECT *, CAST(round(CAST(order_amount AS DECIMAL(38,10)) / NULLIF(order_ct, 0), 2) AS DECIMAL(20,2)) AS avg_price
FROM figures
