-- name: ods_order_latest
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) AS rn
  FROM ods_order_info) WHERE rn = 1
-- name: ods_increment_extract
SELECT * EXCLUDE (rn, dt), '{day}' AS dt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) AS rn
  FROM ods_order_info) WHERE rn = 1
  AND create_time >= '{day} 00:00:00' AND create_time < '{next_day} 00:00:00'
  AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
-- name: ods_first_load
SELECT * EXCLUDE (rn, dt), substr(create_time, 1, 10) AS dt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) AS rn
  FROM ods_order_info) WHERE rn = 1
  AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND create_time < '{until} 00:00:00'
-- name: ods_dim_full_reload
SELECT 'ods_user_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ods_user_info
UNION ALL SELECT 'ods_product_info', COUNT(*) FROM ods_product_info
UNION ALL SELECT 'ods_brand_info', COUNT(*) FROM ods_brand_info
UNION ALL SELECT 'ods_category_info', COUNT(*) FROM ods_category_info
UNION ALL SELECT 'dim_code_value', COUNT(*) FROM dim_code_value
-- name: recon_counts
WITH names AS (SELECT * FROM (VALUES ('order_info'), ('order_detail'), ('payment_info')) t(table_name)),
wh AS (
  SELECT 'order_info' AS table_name, COUNT(*) AS c FROM ods_order_info WHERE dt = '{day}'
  UNION ALL SELECT 'order_detail', COUNT(*) FROM ods_order_detail WHERE dt = '{day}'
  UNION ALL SELECT 'payment_info', COUNT(*) FROM ods_payment_info WHERE dt = '{day}'),
src AS (SELECT source_table AS table_name, COUNT(*) AS c FROM landing_tsv WHERE dt = '{day}' GROUP BY 1)
SELECT n.table_name, CAST(COALESCE(wh.c, 0) AS BIGINT) AS warehouse_count,
  CAST(COALESCE(src.c, 0) AS BIGINT) AS source_count, COALESCE(wh.c, 0) = COALESCE(src.c, 0) AS same
FROM names n LEFT JOIN wh USING (table_name) LEFT JOIN src USING (table_name)
-- name: compact_partitions
SELECT * FROM ods_order_detail
