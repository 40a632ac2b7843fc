-- Latest statistic of every check (data_time <= {t}, ties by id) against its
-- last-7-days baseline: actual / expected > 1.5.
WITH latest AS (
  SELECT unique_code, statistics_name,
    arg_max_null(statistics_value, (data_time, id)) FILTER (WHERE data_time <= {t}) AS actual
  FROM dq_statistics_value GROUP BY unique_code, statistics_name
),
base AS ({baseline}),
j AS (
  SELECT l.unique_code, l.statistics_name, l.actual::DOUBLE AS actual, b.baseline::DOUBLE AS expected
  FROM latest l JOIN base b USING (unique_code, statistics_name)
)
SELECT *, CASE WHEN expected <> 0 THEN actual / expected END AS check_value,
  CASE WHEN expected <> 0 THEN actual / expected END > 1.5 AS condition_met
FROM j
