-- Per-user order metrics over the whole order grain, yesterday = {yesterday},
-- recency to {as_of}. Needs a relation `fact` (the clean fact).
WITH g AS (
  SELECT DISTINCT user_id, order_id, create_time, payment_time, order_total_amount, order_pay_amount
  FROM fact
),
m AS (
  SELECT user_id,
    TRY_CAST(substr(MIN(create_time), 1, 10) AS DATE) AS first_order_date,
    TRY_CAST(substr(MAX(create_time), 1, 10) AS DATE) AS last_order_date,
    TRY_CAST(substr(MIN(payment_time), 1, 10) AS DATE) AS first_pay_date,
    TRY_CAST(substr(MAX(payment_time), 1, 10) AS DATE) AS last_pay_date,
    CAST(COUNT(*) AS BIGINT) AS order_count,
    CAST(SUM(order_total_amount) AS DECIMAL(20,2)) AS total_order_amount,
    CAST(COUNT(CASE WHEN payment_time IS NOT NULL AND payment_time <> '' THEN 1 END) AS BIGINT) AS pay_order_count,
    CAST(SUM(order_pay_amount) AS DECIMAL(20,2)) AS total_pay_amount,
    CAST(COUNT(CASE WHEN starts_with(create_time, '{yesterday}') THEN 1 END) AS BIGINT) AS is_current_order_ct,
    CAST(COALESCE(SUM(CASE WHEN starts_with(create_time, '{yesterday}') THEN order_total_amount END), 0) AS DECIMAL(20,2)) AS is_current_order_amout,
    CAST(COUNT(CASE WHEN starts_with(payment_time, '{yesterday}') THEN 1 END) AS BIGINT) AS is_current_pay_ct,
    CAST(COALESCE(SUM(CASE WHEN starts_with(payment_time, '{yesterday}') THEN order_pay_amount END), 0) AS DECIMAL(20,2)) AS is_current_pay_amout
  FROM g GROUP BY user_id
)
SELECT *,
  CAST(round(CAST(is_current_order_amout AS DECIMAL(38,10)) / CAST(NULLIF(is_current_order_ct, 0) AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS is_current_avg_price,
  CAST(date_diff('day', last_order_date, DATE '{as_of}') AS INTEGER) AS r,
  order_count AS f,
  total_pay_amount AS m
FROM m
