-- name: ods_tsv_parse
WITH f AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f, dt, file_name, line_no
  FROM landing_tsv WHERE source_table = 'order_info'
)
SELECT
  {columns},
  dt, file_name, line_no
FROM f
