-- One row per user and order. Needs a relation `fact` (the clean fact).
SELECT user_id, order_id, MIN(create_time) AS create_time, MIN(payment_time) AS payment_time,
  MAX(order_total_amount) AS order_total_amount, MAX(order_pay_amount) AS order_pay_amount
FROM fact GROUP BY user_id, order_id
