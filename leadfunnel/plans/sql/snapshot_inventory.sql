-- Rows, distinct keys and repeated rows per snapshot table and well-formed day.
SELECT 'lead_snapshots' AS source_table, a.data_dt, a.rows, a.keys, a.rows - b.d AS repeated_rows
FROM (SELECT data_dt, count(*) AS rows, count(DISTINCT leads_id) AS keys FROM lead_snapshots WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false) GROUP BY data_dt) AS a
JOIN (SELECT data_dt, count(*) AS d FROM (SELECT DISTINCT * FROM lead_snapshots WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)) AS x GROUP BY data_dt) AS b
  ON a.data_dt = b.data_dt
UNION ALL
SELECT 'class_bookings' AS source_table, a.data_dt, a.rows, a.keys, a.rows - b.d AS repeated_rows
FROM (SELECT data_dt, count(*) AS rows, count(DISTINCT booking_id) AS keys FROM class_bookings WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false) GROUP BY data_dt) AS a
JOIN (SELECT data_dt, count(*) AS d FROM (SELECT DISTINCT * FROM class_bookings WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)) AS x GROUP BY data_dt) AS b
  ON a.data_dt = b.data_dt
UNION ALL
SELECT 'service_plans' AS source_table, a.data_dt, a.rows, a.keys, a.rows - b.d AS repeated_rows
FROM (SELECT data_dt, count(*) AS rows, count(DISTINCT plan_id) AS keys FROM service_plans WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false) GROUP BY data_dt) AS a
JOIN (SELECT data_dt, count(*) AS d FROM (SELECT DISTINCT * FROM service_plans WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)) AS x GROUP BY data_dt) AS b
  ON a.data_dt = b.data_dt
