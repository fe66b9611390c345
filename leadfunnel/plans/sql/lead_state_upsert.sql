-- Each lead's latest well-formed snapshot row; ties to the greatest milestones, NULLs lowest.
SELECT leads_id, data_dt, is_cc_touch_time, first_connected_time, first_appointed_time, first_attend_time,
    first_valid_finish_time, first_order_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY leads_id ORDER BY data_dt DESC NULLS LAST, first_order_time DESC NULLS LAST, first_valid_finish_time DESC NULLS LAST, first_attend_time DESC NULLS LAST, first_appointed_time DESC NULLS LAST, first_connected_time DESC NULLS LAST, is_cc_touch_time DESC NULLS LAST) AS rn
    FROM lead_snapshots
    WHERE coalesce(regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt, false)
) AS s
WHERE rn = 1
