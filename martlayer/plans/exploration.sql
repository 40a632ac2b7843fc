-- name: explore_duplicate_keys
SELECT 'ods_user_info' AS table_name, user_id AS key_value, COUNT(*) AS row_count FROM ods_user_info WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ods_product_info', product_id, COUNT(*) FROM ods_product_info WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ods_order_info', order_id, COUNT(*) FROM ods_order_info WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ods_order_detail', detail_id, COUNT(*) FROM ods_order_detail WHERE detail_id IS NOT NULL GROUP BY detail_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ods_payment_info', pay_id, COUNT(*) FROM ods_payment_info WHERE pay_id IS NOT NULL GROUP BY pay_id HAVING COUNT(*) > 1
-- name: explore_blank_fields
SELECT user_id, COALESCE(city = '', false) AS blank_city, COALESCE(province = '', false) AS blank_province,
  user_level IS NULL AS null_level, status IS NULL AS null_status
FROM ods_user_info
WHERE city = '' OR province = '' OR user_level IS NULL OR status IS NULL
-- name: explore_order_amount_identity
SELECT order_id, dt, total_amount, discount_amount, freight_amount, pay_amount,
  CAST(total_amount - discount_amount + freight_amount AS DECIMAL(14,2)) AS expected_pay
FROM ods_order_info WHERE total_amount - discount_amount + freight_amount <> pay_amount
-- name: explore_detail_amount_identity
SELECT detail_id, dt, CAST(product_price * product_quantity AS DECIMAL(21,2)) AS line_amount, total_amount
FROM ods_order_detail WHERE product_price * product_quantity <> total_amount
-- name: explore_time_anomaly
SELECT order_id, dt, create_time, payment_time FROM ods_order_info
WHERE payment_time < create_time AND payment_time <> ''
-- name: explore_orders_without_detail
SELECT order_id FROM ods_order_info EXCEPT SELECT order_id FROM ods_order_detail
-- name: explore_detail_without_order
SELECT order_id FROM ods_order_detail EXCEPT SELECT order_id FROM ods_order_info
-- name: explore_amount_mismatch
SELECT order_id, CAST(amt AS DECIMAL(12,2)) AS total_amount FROM (
  SELECT order_id, CAST(total_amount AS DECIMAL(22,2)) AS amt FROM ods_order_info
  EXCEPT
  SELECT order_id, CAST(SUM(total_amount) AS DECIMAL(22,2)) FROM ods_order_detail GROUP BY order_id)
-- name: explore_special_names
SELECT product_id, product_name FROM ods_product_info
WHERE product_name IS NOT NULL
  AND regexp_matches(replace(product_name, ' ', ''), '[^\x{4E00}-\x{9FA5}a-zA-Z0-9]')
-- name: order_lookup
WITH pick AS (SELECT MIN(order_id) AS id FROM (SELECT order_id FROM ods_order_info GROUP BY order_id HAVING COUNT(DISTINCT dt) > 1)),
l AS (SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS line_total, COUNT(*) AS line_count
      FROM ods_order_detail WHERE order_id = (SELECT id FROM pick))
SELECT o.order_id, o.dt, o.order_status, o.total_amount, o.pay_amount, o.update_time, l.line_total,
  CAST(l.line_count AS BIGINT) AS line_count
FROM ods_order_info o, l WHERE o.order_id = (SELECT id FROM pick)
-- name: payment_order_reconcile
WITH latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY update_time DESC, dt DESC) AS rn
                 FROM ods_order_info) WHERE rn = 1),
o AS (SELECT order_id, pay_amount AS order_pay_amount FROM latest WHERE order_status IN (1, 2, 3)),
p AS (SELECT order_id, CAST(SUM(pay_amount) AS DECIMAL(22,2)) AS paid_amount
      FROM (SELECT DISTINCT pay_id, order_id, pay_amount FROM ods_payment_info WHERE payment_status = 1)
      GROUP BY order_id)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, o.order_pay_amount, p.paid_amount,
  CAST(p.paid_amount - o.order_pay_amount AS DECIMAL(23,2)) AS difference
FROM o FULL JOIN p ON o.order_id = p.order_id
WHERE o.order_pay_amount IS DISTINCT FROM p.paid_amount
