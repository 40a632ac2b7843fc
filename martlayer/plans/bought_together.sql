WITH orders AS (
  SELECT order_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST, dt DESC) AS version
    FROM ods_order_info)
  WHERE version = 1 AND order_status BETWEEN 1 AND 3 AND payment_time > create_time
), baskets AS (
  SELECT DISTINCT order_id, product_id FROM ods_order_detail JOIN orders USING (order_id)
), held AS (
  SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS order_count
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, partner_id) AS partner_rank FROM pairs
)
SELECT r.product_id, CAST(partner_rank AS INT) AS partner_rank, partner_id, order_count, order_count / p.n AS share,
  (order_count / p.n) / (q.n / (SELECT COUNT(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN held p ON p.product_id = r.product_id JOIN held q ON q.product_id = r.partner_id
WHERE partner_rank <= 10
