-- Buyers of each first-order day who ordered again n days later, up to {last}.
-- Needs a relation `grain` (one row per user and order).
WITH days AS (
  SELECT DISTINCT user_id, TRY_CAST(substr(create_time, 1, 10) AS DATE) AS day FROM grain
  WHERE user_id IS NOT NULL AND TRY_CAST(substr(create_time, 1, 10) AS DATE) <= DATE '{last}'
),
cohort AS (SELECT user_id, MIN(day) AS cohort_date FROM days GROUP BY user_id),
asked AS (
  SELECT cohort_date, COUNT(*) AS cohort_users,
    unnest(range(0, date_diff('day', cohort_date, DATE '{last}') + 1)) AS n
  FROM cohort GROUP BY cohort_date
),
back AS (
  SELECT cohort_date, date_diff('day', cohort_date, day) AS n, COUNT(*) AS returned
  FROM days JOIN cohort USING (user_id) GROUP BY ALL
)
SELECT cohort_date, CAST(n AS INTEGER) AS day_number, cohort_users, COALESCE(returned, 0) AS retained_users,
  CAST(round(COALESCE(returned, 0) / cohort_users, 4) AS DECIMAL(20,4)) AS retention_rate
FROM asked LEFT JOIN back USING (cohort_date, n)
