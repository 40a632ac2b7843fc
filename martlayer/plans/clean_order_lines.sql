-- Clean order × product fact of every load day (DuckDB). Restrict to one
-- load day by filtering dt on the result.
WITH o AS (
  SELECT * FROM ods_order_info
  WHERE order_status BETWEEN 1 AND 3 AND payment_time > create_time
),
l AS (
  SELECT order_id, product_id,
         TRY_CAST(product_price * product_quantity AS DECIMAL(16,2)) AS amt
  FROM ods_order_detail
),
ol AS (
  SELECT o.*, l.product_id AS l_product_id, l.amt,
         TRY_CAST(SUM(l.amt) OVER (PARTITION BY o.order_id, o.dt) AS DECIMAL(16,2)) AS line_sum
  FROM o LEFT JOIN l ON o.order_id = l.order_id
),
digits AS (
  SELECT *, regexp_replace(replace(phone, '+86', ''), '[^0-9]', '', 'g') AS d FROM ods_user_info
),
u AS (
  SELECT u.user_id, u.username,
    CASE WHEN u.gender = 1 THEN '男' WHEN u.gender = 2 THEN '女' ELSE '未知' END AS gender,
    u.age,
    CASE WHEN u.phone IS NULL THEN NULL
         WHEN regexp_full_match(u.d, '1[3-9][0-9]{9}') THEN substr(u.d, 1, 4) || '****' || right(u.d, 4)
         ELSE '****' END AS phone,
    CASE WHEN u.city = '' THEN '未知城市' ELSE u.city END AS city,
    CASE WHEN u.province = '' THEN '未知省份' ELSE u.province END AS province,
    u.register_date,
    CASE WHEN u.register_channel = 'APP' THEN 'APP端' WHEN u.register_channel = 'PC' THEN 'PC端'
         ELSE '小程序' END AS register_channel,
    c.code_label AS user_level,
    CASE WHEN u.status = 0 THEN '禁用' ELSE '正常' END AS status
  FROM digits u
  LEFT JOIN dim_code_value c
    ON c.code_group = 'user_level' AND c.code_value = CAST(u.user_level AS VARCHAR)
),
p AS (
  SELECT p.product_id, p.product_name, c.category_name, b.brand_name
  FROM ods_product_info p
  LEFT JOIN ods_category_info c ON p.category_id = c.category_id
  LEFT JOIN ods_brand_info b ON p.brand_id = b.brand_id
)
SELECT ol.user_id, u.username, u.gender, u.age, u.phone, u.city, u.province, u.register_date,
  u.register_channel, u.user_level, u.status, ol.order_id,
  CAST(ol.freight_amount AS DECIMAL(16,2)) AS freight_amount,
  CAST(ol.discount_amount AS DECIMAL(16,2)) AS discount_amount,
  ol.create_time, ol.payment_time, pm.code_label AS payment_method, os.code_label AS order_status,
  ol.delivery_time, ol.receive_time, ol.amt AS order_product_amount,
  ol.line_sum AS order_total_amount,
  TRY_CAST(ol.line_sum - ol.discount_amount + ol.freight_amount AS DECIMAL(16,2)) AS order_pay_amount,
  p.product_name, p.category_name, p.brand_name, ol.dt
FROM ol
LEFT JOIN u ON ol.user_id = u.user_id
LEFT JOIN p ON ol.l_product_id = p.product_id
LEFT JOIN dim_code_value pm ON pm.code_group = 'payment_method' AND pm.code_value = ol.payment_method
LEFT JOIN dim_code_value os
  ON os.code_group = 'order_status' AND os.code_value = CAST(ol.order_status AS VARCHAR)
