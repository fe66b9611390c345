-- Whole hours from touch to each milestone per distinct as-of snapshot row.
SELECT leads_id,
    date_sub('hour', is_cc_touch_time, first_connected_time) AS net_hours,
    date_sub('hour', is_cc_touch_time, first_appointed_time) AS apt_hours,
    date_sub('hour', is_cc_touch_time, first_attend_time) AS atd_hours,
    date_sub('hour', is_cc_touch_time, first_valid_finish_time) AS fin_hours,
    date_sub('hour', is_cc_touch_time, first_order_time) AS ord_hours
FROM (SELECT DISTINCT * FROM lead_snapshots WHERE data_dt = '2022-05-01') AS s
