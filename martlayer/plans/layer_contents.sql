SELECT 'ods' AS layer, 'ods_order_info' AS table_name, dt, COUNT(*) AS row_count FROM loaded_order_info GROUP BY dt
UNION ALL SELECT 'ods', 'ods_order_detail', dt, COUNT(*) FROM loaded_order_detail GROUP BY dt
UNION ALL SELECT 'ods', 'ods_payment_info', dt, COUNT(*) FROM loaded_payment_info GROUP BY dt
UNION ALL SELECT 'ods', 'ods_user_info', NULL, COUNT(*) FROM ods_user_info
UNION ALL SELECT 'ods', 'ods_product_info', NULL, COUNT(*) FROM ods_product_info
UNION ALL SELECT 'ods', 'ods_brand_info', NULL, COUNT(*) FROM ods_brand_info
UNION ALL SELECT 'ods', 'ods_category_info', NULL, COUNT(*) FROM ods_category_info
UNION ALL SELECT 'dim', 'dim_code_value', NULL, COUNT(*) FROM dim_code_value
UNION ALL SELECT 'dwd', 'dwd_user_order_clean', dt, COUNT(*) FROM fact GROUP BY dt
UNION ALL SELECT 'dws', 'dws_user_day_snapshot', dt, COUNT(*) FROM snap WHERE dt IN (SELECT d FROM days) GROUP BY dt
UNION ALL SELECT 'dws', 'dws_user_topic_wide', NULL, COUNT(DISTINCT user_id) FROM fact
UNION ALL SELECT 'ads', 'ads_user_daily_report', NULL, 1
