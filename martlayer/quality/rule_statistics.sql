-- name: dq_null_check
SELECT 'nulls' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_user_info WHERE city IS NULL OR city = ''
-- name: dq_null_rate
WITH a AS (SELECT COUNT(*) FILTER (WHERE payment_time IS NULL OR payment_time = '') AS actual,
                  COUNT(*) AS expected FROM ods_order_info WHERE dt = '{day}')
SELECT CAST(actual AS BIGINT) AS actual, CAST(expected AS BIGINT) AS expected,
  actual::DOUBLE / NULLIF(expected, 0) AS check_value FROM a
-- name: dq_custom_sql
SELECT 'null_status' AS statistics_name,
  CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS statistics_value
FROM ods_order_info WHERE dt >= '2026-10-25'
-- name: dq_multi_table_accuracy
SELECT CAST((SELECT COUNT(*) FROM ods_order_detail d WHERE d.dt = '{day}'
   AND NOT EXISTS (SELECT 1 FROM ods_order_info o WHERE o.order_id = d.order_id)) AS BIGINT) AS miss,
  CAST((SELECT COUNT(*) FROM ods_order_info) AS BIGINT) AS total
-- name: dq_value_comparison
SELECT CAST(s AS BIGINT) AS statistics_value, CAST(t AS BIGINT) AS comparison_value, s = t AS equal
FROM (SELECT (SELECT COUNT(*) FROM ods_order_info WHERE dt = '{day}') AS s,
             (SELECT COUNT(*) FROM landing_tsv WHERE source_table = 'order_info' AND dt = '{day}') AS t)
-- name: dq_field_length
SELECT 'valids' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_product_info WHERE length(product_name) > 40
-- name: dq_uniqueness
SELECT 'duplicates' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM (SELECT order_id FROM ods_order_info GROUP BY order_id HAVING COUNT(*) > 1)
-- name: dq_regexp
SELECT 'regexps' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_user_info WHERE phone IS NOT NULL AND NOT regexp_matches(phone, '^1[3-9][0-9]{{9}}$')
-- name: dq_timeliness
SELECT 'timeliness' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_order_info
WHERE dt = '{day}'
  AND try_strptime(payment_time, '%Y-%m-%d %H:%M:%S')
      BETWEEN TIMESTAMP '{day} 00:00:00' AND TIMESTAMP '{day} 23:59:59'
-- name: dq_enumeration
SELECT 'enums' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_user_info WHERE register_channel IS NULL OR register_channel NOT IN ('APP', 'PC', 'MiniProgram')
-- name: dq_table_count
SELECT 'total' AS statistics_name, CAST(COUNT(*) AS BIGINT) AS statistics_value
FROM ods_order_detail WHERE dt = '{day}'
-- name: dq_scorecard
SELECT * FROM (VALUES
  ('nulls', (SELECT COUNT(*) FROM ods_user_info WHERE city IS NULL OR city = '')),
  ('regexps', (SELECT COUNT(*) FROM ods_user_info WHERE phone IS NOT NULL AND NOT regexp_matches(phone, '^1[3-9][0-9]{{9}}$'))),
  ('enums', (SELECT COUNT(*) FROM ods_user_info WHERE register_channel IS NULL OR register_channel NOT IN ('APP', 'PC', 'MiniProgram'))),
  ('valids', (SELECT COUNT(*) FROM ods_user_info WHERE length(username) > 20)),
  ('duplicates', (SELECT COUNT(*) FROM (SELECT user_id FROM ods_user_info GROUP BY user_id HAVING COUNT(*) > 1))),
  ('total', (SELECT COUNT(*) FROM ods_user_info))
) t(statistics_name, statistics_value)
-- name: dq_run_with_history
WITH s AS (SELECT COUNT(*)::DOUBLE AS v FROM ods_user_info WHERE city IS NULL OR city = '')
SELECT 'user_city_nulls' AS unique_code, 'nulls' AS statistics_name, v AS statistics_value,
  0.0::DOUBLE AS comparison_value, v - 0.0 AS check_value, v - 0.0 > 0 AS condition_met,
  'alert' AS failure_strategy
FROM s
