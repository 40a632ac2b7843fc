-- Value segment of every user from per-user r, f, m (relation `metrics`) split
-- at the lower medians, each truncated to an integer.
WITH t AS (
  SELECT CAST(trunc(quantile_disc(r, 0.5)) AS BIGINT) AS mr,
         CAST(trunc(quantile_disc(f, 0.5)) AS BIGINT) AS mf,
         CAST(trunc(quantile_disc(m, 0.5)) AS BIGINT) AS mm
  FROM metrics
),
b AS (
  SELECT metrics.user_id, metrics.r, metrics.f, metrics.m,
         r <= mr AS rr, f >= mf AS ff, m >= mm AS vv
  FROM metrics, t
)
SELECT user_id, CAST(r AS INTEGER) AS r, CAST(f AS BIGINT) AS f, CAST(m AS DECIMAL(20,2)) AS m,
  CASE WHEN rr AND ff AND vv THEN '重要价值客户'
       WHEN rr AND NOT ff AND vv THEN '重要发展客户'
       WHEN NOT rr AND ff AND vv THEN '重要保持客户'
       WHEN NOT rr AND NOT ff AND vv THEN '重要挽留客户'
       WHEN rr AND ff AND NOT vv THEN '一般价值客户'
       WHEN rr AND NOT ff AND NOT vv THEN '一般发展客户'
       WHEN NOT rr AND ff AND NOT vv THEN '一般保持客户'
       WHEN NOT rr AND NOT ff AND NOT vv THEN '一般挽留客户'
       ELSE '其他' END AS user_segment,
  CASE WHEN rr AND ff AND vv THEN '重点维护，VIP 服务'
       WHEN rr AND NOT ff AND vv THEN '提升消费频次'
       WHEN NOT rr AND ff AND vv THEN '唤回，防止流失'
       WHEN NOT rr AND NOT ff AND vv THEN '强唤回，优惠刺激'
       WHEN rr AND ff AND NOT vv THEN '提升客单价'
       WHEN rr AND NOT ff AND NOT vv THEN '培养消费习惯'
       WHEN NOT rr AND ff AND NOT vv THEN '提升客单价 + 唤回'
       WHEN NOT rr AND NOT ff AND NOT vv THEN '低成本触达或放弃'
       ELSE '其他' END AS user_operation_strategy
FROM b
