-- Most used payment method, brand and category per user, ties kept, as
-- sorted 'value:1' tags. Needs a relation `fact` (the clean fact).
WITH long AS (
  SELECT user_id, 'payment' AS attr, payment_method AS value FROM fact
  UNION ALL SELECT user_id, 'brand', brand_name FROM fact
  UNION ALL SELECT user_id, 'category', category_name FROM fact
),
c AS (SELECT user_id, attr, value, COUNT(*) AS cnt FROM long GROUP BY user_id, attr, value),
r AS (SELECT *, RANK() OVER (PARTITION BY user_id, attr ORDER BY cnt DESC) AS rk FROM c)
SELECT user_id,
  COALESCE(list_sort(list(value || ':1') FILTER (WHERE attr = 'payment' AND rk = 1 AND value IS NOT NULL)), []::VARCHAR[]) AS payment_fav,
  COALESCE(list_sort(list(value || ':1') FILTER (WHERE attr = 'brand' AND rk = 1 AND value IS NOT NULL)), []::VARCHAR[]) AS brand_fav,
  COALESCE(list_sort(list(value || ':1') FILTER (WHERE attr = 'category' AND rk = 1 AND value IS NOT NULL)), []::VARCHAR[]) AS category_fav
FROM r GROUP BY user_id
