-- Line-grain vs order-grain revenue of the clean fact (relation `fact`).
WITH a AS (SELECT COUNT(*) AS detail_rows, SUM(order_total_amount) AS inflated FROM fact),
g AS (SELECT COUNT(*) AS orders, SUM(order_total_amount) AS amount FROM (
  SELECT DISTINCT user_id, order_id, create_time, payment_time, order_total_amount, order_pay_amount
  FROM fact))
SELECT CAST(detail_rows AS BIGINT) AS detail_rows, CAST(orders AS BIGINT) AS orders,
  CAST(inflated AS DECIMAL(30,2)) AS inflated_amount, CAST(amount AS DECIMAL(30,2)) AS order_amount,
  CAST(inflated AS DOUBLE) / NULLIF(CAST(amount AS DOUBLE), 0) AS inflation
FROM a, g
