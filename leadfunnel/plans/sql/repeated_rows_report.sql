-- Rows, distinct whole rows and distinct first-column keys of every input table.
SELECT 'group_buy' AS source_table,
    (SELECT count(*) FROM group_buy) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM group_buy) AS x) AS distinct_rows,
    (SELECT count(DISTINCT gb_id) FROM group_buy) AS distinct_keys
UNION ALL
SELECT 'group_orders' AS source_table,
    (SELECT count(*) FROM group_orders) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM group_orders) AS x) AS distinct_rows,
    (SELECT count(DISTINCT id) FROM group_orders) AS distinct_keys
UNION ALL
SELECT 'products' AS source_table,
    (SELECT count(*) FROM products) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products) AS x) AS distinct_rows,
    (SELECT count(DISTINCT sku_code) FROM products) AS distinct_keys
UNION ALL
SELECT 'channels' AS source_table,
    (SELECT count(*) FROM channels) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM channels) AS x) AS distinct_rows,
    (SELECT count(DISTINCT channel_id) FROM channels) AS distinct_keys
UNION ALL
SELECT 'course_orders' AS source_table,
    (SELECT count(*) FROM course_orders) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM course_orders) AS x) AS distinct_rows,
    (SELECT count(DISTINCT package_order_id) FROM course_orders) AS distinct_keys
UNION ALL
SELECT 'leads' AS source_table,
    (SELECT count(*) FROM leads) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM leads) AS x) AS distinct_rows,
    (SELECT count(DISTINCT leads_id) FROM leads) AS distinct_keys
UNION ALL
SELECT 'lead_snapshots' AS source_table,
    (SELECT count(*) FROM lead_snapshots) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_snapshots) AS x) AS distinct_rows,
    (SELECT count(DISTINCT leads_id) FROM lead_snapshots) AS distinct_keys
UNION ALL
SELECT 'service_plans' AS source_table,
    (SELECT count(*) FROM service_plans) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM service_plans) AS x) AS distinct_rows,
    (SELECT count(DISTINCT plan_id) FROM service_plans) AS distinct_keys
UNION ALL
SELECT 'coin_ledger' AS source_table,
    (SELECT count(*) FROM coin_ledger) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM coin_ledger) AS x) AS distinct_rows,
    (SELECT count(DISTINCT op_id) FROM coin_ledger) AS distinct_keys
UNION ALL
SELECT 'app_users' AS source_table,
    (SELECT count(*) FROM app_users) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users) AS x) AS distinct_rows,
    (SELECT count(DISTINCT user_id) FROM app_users) AS distinct_keys
UNION ALL
SELECT 'cities' AS source_table,
    (SELECT count(*) FROM cities) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM cities) AS x) AS distinct_rows,
    (SELECT count(DISTINCT city_name_new) FROM cities) AS distinct_keys
UNION ALL
SELECT 'class_bookings' AS source_table,
    (SELECT count(*) FROM class_bookings) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM class_bookings) AS x) AS distinct_rows,
    (SELECT count(DISTINCT booking_id) FROM class_bookings) AS distinct_keys
