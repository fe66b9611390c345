-- Distinct coin operations logged in a later calendar month than created.
SELECT op_id, user_id, op_type,
    strftime(created_time, '%Y-%m') AS created_mon,
    strftime(logged_time, '%Y-%m') AS logged_mon,
    date_sub('hour', created_time, logged_time) AS lag_hours
FROM (SELECT DISTINCT * FROM coin_ledger) AS c
WHERE year(logged_time) * 12 + month(logged_time) > year(created_time) * 12 + month(created_time)
