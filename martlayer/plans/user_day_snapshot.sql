-- User day snapshot of each day from {start} to {end}, by brute force: for every
-- day D, the distinct order-grain rows of fact rows with dt <= D. Needs a
-- relation `fact` (the clean fact).
WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS day
  FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
g AS (
  SELECT DISTINCT days.day, f.user_id, f.order_id, f.create_time, f.payment_time,
         f.order_total_amount, f.order_pay_amount
  FROM fact f JOIN days ON f.dt <= days.day
)
SELECT user_id,
  CAST(COUNT(CASE WHEN starts_with(create_time, day) THEN 1 END) AS BIGINT) AS day_order_count,
  CAST(COALESCE(SUM(CASE WHEN starts_with(create_time, day) THEN order_total_amount END), 0)
       AS DECIMAL(20,2)) AS day_order_amount,
  CAST(COUNT(CASE WHEN starts_with(payment_time, day) THEN 1 END) AS BIGINT) AS day_pay_count,
  CAST(COALESCE(SUM(CASE WHEN starts_with(payment_time, day) THEN order_pay_amount END), 0)
       AS DECIMAL(20,2)) AS day_pay_amount,
  CAST(COUNT(*) AS BIGINT) AS total_order_count,
  CAST(SUM(order_total_amount) AS DECIMAL(20,2)) AS total_order_amount,
  CAST(SUM(order_pay_amount) AS DECIMAL(20,2)) AS total_pay_amount,
  day AS dt
FROM g GROUP BY user_id, day
