-- Snapshot rows whose day string is not exactly yyyy-MM-dd naming a real date.
SELECT 'lead_snapshots' AS source_table, leads_id AS row_key, data_dt FROM lead_snapshots WHERE NOT coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)
UNION ALL
SELECT 'class_bookings' AS source_table, booking_id AS row_key, data_dt FROM class_bookings WHERE NOT coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)
UNION ALL
SELECT 'service_plans' AS source_table, plan_id AS row_key, data_dt FROM service_plans WHERE NOT coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)
