WITH RECURSIVE up AS (
  SELECT category_id, category_id AS ancestor FROM ods_category_info
  UNION
  SELECT up.category_id, p.category_id
  FROM up JOIN ods_category_info c ON c.category_id = up.ancestor
  JOIN ods_category_info p ON p.category_id = c.parent_id
), orders AS (
  SELECT order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST, dt DESC) AS version
    FROM ods_order_info)
  WHERE version = 1 AND order_status BETWEEN 1 AND 3 AND payment_time > create_time
), lines AS (
  SELECT DISTINCT ON (d.detail_id) d.order_id, d.product_price, d.product_quantity, c.category_id
  FROM ods_order_detail d JOIN orders USING (order_id)
  LEFT JOIN ods_product_info p ON p.product_id = d.product_id
  LEFT JOIN ods_category_info c ON c.category_id = p.category_id
), counted AS (
  SELECT lines.*, up.ancestor FROM lines LEFT JOIN up USING (category_id)
), categories AS (
  SELECT category_id, category_name, category_level FROM ods_category_info
  UNION ALL SELECT NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM lines WHERE category_id IS NULL)
)
SELECT k.category_id, k.category_name, k.category_level, COUNT(DISTINCT order_id) AS order_count,
  coalesce(SUM(product_quantity), 0) AS quantity, coalesce(SUM(product_price * product_quantity), 0) AS amount
FROM categories k LEFT JOIN counted ON counted.ancestor IS NOT DISTINCT FROM k.category_id
GROUP BY ALL
