-- Three most used non-blank payment methods, brands and categories per user,
-- ties cut by value. Needs a relation `fact` (the clean fact).
WITH long AS (
  SELECT user_id, 'payment' AS attr, payment_method AS value FROM fact
  UNION ALL SELECT user_id, 'brand', brand_name FROM fact
  UNION ALL SELECT user_id, 'category', category_name FROM fact
),
c AS (SELECT user_id, attr, value, COUNT(*) AS cnt FROM long
      WHERE value IS NOT NULL AND value <> '' GROUP BY user_id, attr, value),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, attr ORDER BY cnt DESC, value) AS rn
      FROM c)
SELECT user_id,
  CASE WHEN COUNT(*) FILTER (WHERE attr = 'payment') > 0
       THEN list(value ORDER BY rn) FILTER (WHERE attr = 'payment') END AS payment_top3,
  CASE WHEN COUNT(*) FILTER (WHERE attr = 'brand') > 0
       THEN list(value ORDER BY rn) FILTER (WHERE attr = 'brand') END AS brand_top3,
  CASE WHEN COUNT(*) FILTER (WHERE attr = 'category') > 0
       THEN list(value ORDER BY rn) FILTER (WHERE attr = 'category') END AS category_top3
FROM r WHERE rn <= 3 GROUP BY user_id
