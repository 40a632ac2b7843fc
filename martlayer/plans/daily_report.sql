-- The daily KPI row for {as_of} from relations `wide` (the wide table) and
-- `snap` (the user day snapshot of {as_of} - 2 days).
WITH cur AS (
  SELECT COUNT(CASE WHEN first_order_date IS NOT NULL THEN 1 END) AS v,
         COUNT(CASE WHEN is_current_order_ct <> 0 THEN 1 END) AS act,
         SUM(is_current_order_ct) AS oc, SUM(is_current_order_amout) AS oa,
         COUNT(CASE WHEN is_current_pay_ct <> 0 THEN 1 END) AS pu,
         SUM(is_current_pay_amout) AS pa, SUM(is_current_pay_ct) AS pc,
         SUM(total_order_amount) AS ta
  FROM wide
),
prev AS (SELECT SUM(day_order_count) AS b1, SUM(day_pay_amount) AS b2 FROM snap)
SELECT '{as_of}' AS stat_date, CAST(v AS BIGINT) AS valid_users_count,
  CAST(act AS BIGINT) AS daily_active_users, CAST(oc AS BIGINT) AS order_count,
  CAST(oa AS DECIMAL(20,2)) AS order_amount, CAST(pu AS BIGINT) AS pay_order_count,
  CAST(pa AS DECIMAL(20,2)) AS pay_amount,
  CAST(round(oc::DOUBLE / NULLIF(v, 0), 4) AS DECIMAL(20,4)) AS order_conversion_rate,
  CAST(round(pc::DOUBLE / NULLIF(v, 0), 4) AS DECIMAL(20,4)) AS pay_conversion_rate,
  CAST(round(ta::DOUBLE / NULLIF(v, 0), 2) AS DECIMAL(20,2)) AS avg_order_amount,
  CAST(round((oc - b1)::DOUBLE / NULLIF(b1, 0) * 100, 2) AS DECIMAL(20,2)) AS order_count_wow_rate,
  CAST(round((pa - b2)::DOUBLE / NULLIF(b2, 0) * 100, 2) AS DECIMAL(20,2)) AS pay_amount_wow_rate
FROM cur, prev
