-- name: decoded_with_reason
WITH r AS (
  SELECT partition, "offset", broker_time, value,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM order_events
),
c AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.payload') END AS p FROM r),
t AS (
  SELECT *,
    json_type(p, '$.event_id') AS t_eid, json_type(p, '$.order_id') AS t_oid,
    json_type(p, '$.user_id') AS t_uid, json_type(p, '$.event_type') AS t_type,
    json_type(p, '$.event_time') AS t_time, json_type(p, '$.amount') AS t_amt,
    json_extract_string(p, '$.event_id') AS eid, json_extract_string(p, '$.order_id') AS oid,
    json_extract_string(p, '$.user_id') AS uid, json_extract_string(p, '$.event_type') AS etype,
    json_extract_string(p, '$.event_time') AS etime, json_extract_string(p, '$.amount') AS amt
  FROM c
)
SELECT partition, "offset", broker_time, value,
  TRY_CAST(eid AS BIGINT) AS event_id, TRY_CAST(oid AS BIGINT) AS order_id,
  TRY_CAST(uid AS BIGINT) AS user_id, etype AS event_type,
  TRY_CAST(amt AS DECIMAL(14,2)) AS amount,
  try_strptime(etime, '%Y-%m-%d %H:%M:%S') AS event_time,
  CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN p IS NULL OR json_type(p) <> 'OBJECT' THEN 'no_payload'
    WHEN coalesce(t_eid, 'NULL') = 'NULL' OR coalesce(t_oid, 'NULL') = 'NULL'
      OR coalesce(t_type, 'NULL') = 'NULL' OR coalesce(t_time, 'NULL') = 'NULL' THEN 'missing_field'
    WHEN t_eid NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(eid AS BIGINT) IS NULL
      OR t_oid NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(oid AS BIGINT) IS NULL
      OR (coalesce(t_uid, 'NULL') <> 'NULL'
          AND (t_uid NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(uid AS BIGINT) IS NULL))
      OR t_time <> 'VARCHAR'
      OR NOT regexp_full_match(etime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      OR try_strptime(etime, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_type'
    WHEN coalesce(t_amt, 'NULL') <> 'NULL'
      AND (t_amt <> 'VARCHAR' OR NOT regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           OR TRY_CAST(amt AS DECIMAL(14,2)) IS NULL) THEN 'bad_amount'
  END AS reason
FROM t
-- name: stream_decode_envelope
SELECT partition, "offset", broker_time, event_id, order_id, user_id, event_type, amount, event_time
FROM checked WHERE reason IS NULL
-- name: stream_rejects
SELECT partition, "offset", broker_time, value, reason FROM checked WHERE reason IS NOT NULL
-- name: stream_dedup
SELECT event_id, arg_min(order_id, broker_time) AS order_id, arg_min(user_id, broker_time) AS user_id,
  arg_min(event_type, broker_time) AS event_type, arg_min(amount, broker_time) AS amount,
  arg_min(event_time, broker_time) AS event_time, MIN(broker_time) AS first_broker_time
FROM checked WHERE reason IS NULL GROUP BY event_id
-- name: stream_late_arrivals
SELECT CAST(event_time AS DATE) AS event_day, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE floor((epoch_us(first_broker_time) - epoch_us(event_time)) / 1000000) > 3600) AS late_events,
  MAX(CAST(floor((epoch_us(first_broker_time) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM dedup GROUP BY 1
-- name: stream_user_day_counters
SELECT user_id, CAST(event_time AS DATE) AS event_day,
  COUNT(*) FILTER (WHERE event_type = 'create') AS order_count,
  CAST(COALESCE(SUM(amount) FILTER (WHERE event_type = 'create'), 0) AS DECIMAL(24,2)) AS order_amount,
  COUNT(*) FILTER (WHERE event_type = 'pay') AS pay_count,
  CAST(COALESCE(SUM(amount) FILTER (WHERE event_type = 'pay'), 0) AS DECIMAL(24,2)) AS pay_amount,
  COUNT(*) FILTER (WHERE event_type = 'cancel') AS cancel_count
FROM dedup WHERE user_id IS NOT NULL GROUP BY 1, 2
-- name: stream_order_state_upsert
WITH e AS (
  SELECT *, CASE event_type WHEN 'create' THEN 0 WHEN 'pay' THEN 1 WHEN 'ship' THEN 2
                            WHEN 'cancel' THEN 3 END AS type_rank
  FROM dedup
)
SELECT order_id,
  COALESCE(MIN(user_id) FILTER (WHERE event_type = 'create'), MIN(user_id)) AS user_id,
  arg_max(event_type, (event_time, type_rank)) AS last_event_type,
  MAX(event_time) AS last_event_time,
  MIN(event_time) FILTER (WHERE event_type = 'create') AS created_at,
  arg_max(event_time, (event_time, event_id)) FILTER (WHERE event_type = 'pay') AS paid_at,
  arg_max_null(amount, (event_time, event_id)) FILTER (WHERE event_type = 'pay') AS pay_amount
FROM e GROUP BY order_id
-- name: recon_stream_warehouse
SELECT coalesce(s.order_id, w.order_id) AS order_id,
  CASE WHEN w.order_id IS NULL THEN 'not_in_warehouse' WHEN s.order_id IS NULL THEN 'not_in_stream' ELSE 'amount' END AS difference,
  s.amount AS stream_amount, w.total_amount AS warehouse_amount
FROM (
  SELECT DISTINCT ON (order_id) order_id, amount FROM dedup
  WHERE event_type = 'create' AND CAST(event_time AS DATE) BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  ORDER BY order_id, event_time, event_id) s
FULL JOIN (
  SELECT order_id, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC NULLS LAST, dt DESC) AS version
    FROM ods_order_info)
  WHERE version = 1 AND TRY_CAST(substr(create_time, 1, 10) AS DATE) BETWEEN DATE '2026-10-25' AND DATE '2026-10-31') w
ON s.order_id = w.order_id
WHERE s.order_id IS NULL OR w.order_id IS NULL OR s.amount IS NULL OR w.total_amount IS NULL OR s.amount <> w.total_amount
