-- Every check formula and operator for each check's latest statistic (data_time <= {t}).
WITH latest AS (
  SELECT unique_code, statistics_name,
    arg_max_null(statistics_value, (data_time, id)) FILTER (WHERE data_time <= {t})::DOUBLE AS actual
  FROM dq_statistics_value GROUP BY unique_code, statistics_name
),
usual AS (SELECT unique_code, statistics_name, baseline::DOUBLE AS usual FROM ({baseline})),
against AS (
  SELECT unique_code, statistics_name, b AS baseline, actual,
    CASE b WHEN 'last7' THEN usual WHEN 'same' THEN actual WHEN 'zero' THEN 0.0::DOUBLE END AS expected
  FROM latest LEFT JOIN usual USING (unique_code, statistics_name),
    (VALUES ('last7'), ('same'), ('zero'), ('null')) v(b)
),
valued AS (
  SELECT *, CASE check_type WHEN 0 THEN expected - actual WHEN 1 THEN actual - expected
      WHEN 2 THEN actual / NULLIF(expected, 0) ELSE (expected - actual) / NULLIF(expected, 0) END AS check_value,
    CASE check_type WHEN 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS threshold
  FROM against, (VALUES (0), (1), (2), (3)) f(check_type)
)
SELECT unique_code, statistics_name, baseline, check_type, operator, actual, expected, threshold, check_value,
  CASE operator WHEN 0 THEN check_value = threshold WHEN 1 THEN check_value < threshold
    WHEN 2 THEN check_value <= threshold WHEN 3 THEN check_value > threshold
    WHEN 4 THEN check_value >= threshold ELSE check_value <> threshold END AS condition_met
FROM valued, (VALUES (0), (1), (2), (3), (4), (5)) o(operator)
