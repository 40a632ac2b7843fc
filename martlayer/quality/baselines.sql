-- Mean of every check's statistic over [{lower}, {upper}), rounded half away
-- from zero to 2 decimals; {lower} and {upper} are timestamp expressions.
SELECT unique_code, statistics_name,
  round(AVG(statistics_value) FILTER (WHERE data_time >= {lower} AND data_time < {upper}), 2) AS baseline
FROM dq_statistics_value GROUP BY unique_code, statistics_name
