-- One wide row per ordering user. Needs relations `fact` (clean fact),
-- `metrics` (user_order_metrics.sql), `fav` (user_favourites.sql) and `seg`
-- (rfm_segments.sql).
WITH prof AS (
  SELECT user_id, arg_max({'username': username, 'gender': gender, 'age': age, 'phone': phone,
    'city': city, 'province': province, 'register_date': register_date,
    'register_channel': register_channel, 'user_level': user_level, 'status': status}, dt) AS p
  FROM fact GROUP BY user_id
)
SELECT prof.user_id, p.username, p.gender, p.age,
  CASE WHEN p.phone = '****' THEN '' ELSE p.phone END AS phone,
  p.city, p.province, p.register_date, p.register_channel, p.user_level, p.status,
  m.first_order_date, m.last_order_date, m.first_pay_date, m.last_pay_date, m.order_count,
  m.total_order_amount, m.pay_order_count, m.total_pay_amount, m.is_current_order_ct,
  m.is_current_order_amout, m.is_current_pay_ct, m.is_current_pay_amout, m.is_current_avg_price,
  fav.brand_fav, fav.category_fav, fav.payment_fav, seg.r, seg.f, seg.user_segment,
  seg.user_operation_strategy
FROM prof
LEFT JOIN metrics m ON prof.user_id = m.user_id
LEFT JOIN fav ON prof.user_id = fav.user_id
LEFT JOIN seg ON prof.user_id = seg.user_id
