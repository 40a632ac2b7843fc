-- Users and pay amount per value segment with shares, from relation `wide`.
WITH s AS (
  SELECT user_segment, COUNT(*) AS user_cnt, SUM(total_pay_amount) AS amount FROM wide
  GROUP BY user_segment
),
t AS (SELECT COUNT(*) AS n, SUM(total_pay_amount) AS amt FROM wide)
SELECT user_segment, CAST(user_cnt AS BIGINT) AS user_cnt,
  CAST(round(user_cnt::DOUBLE / NULLIF(n, 0) * 100, 2) AS DECIMAL(20,2)) AS user_pct,
  CAST(amount AS DECIMAL(20,2)) AS total_amount,
  CAST(round(amount::DOUBLE / NULLIF(amt, 0) * 100, 2) AS DECIMAL(20,2)) AS amount_pct
FROM s, t
