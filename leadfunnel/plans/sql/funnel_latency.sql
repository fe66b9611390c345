-- Campaign leads touched from 2021-07-01 to 2022-01-31 with whole hours to each milestone.
SELECT DISTINCT
    l.leads_id,
    l.user_id,
    l.leads_from_user_id,
    s.is_cc_touch_time,
    l.init_channel_id,
    CASE
        WHEN regexp_matches(upper(c.channel_five_value), 'CC|H5') THEN '直链'
        WHEN regexp_matches(upper(c.channel_five_value), 'PUSH') THEN 'push'
        ELSE '家长端'
    END AS channel_fifth,
    strftime(s.is_cc_touch_time, '%Y-%m') AS mon,
    date_sub('hour', s.is_cc_touch_time, s.first_connected_time) AS fst_net_diff,
    date_sub('hour', s.is_cc_touch_time, s.first_appointed_time) AS fst_apt_diff,
    date_sub('hour', s.is_cc_touch_time, s.first_attend_time) AS fst_atd_diff,
    date_sub('hour', s.is_cc_touch_time, s.first_valid_finish_time) AS fst_fin_diff,
    date_sub('hour', s.is_cc_touch_time, s.first_order_time) AS fst_ord_diff
FROM leads l
JOIN channels c ON c.channel_id = l.init_channel_id
JOIN lead_snapshots s ON s.leads_id = l.leads_id
WHERE c.channel_third = '主课时拼团'
  AND l.is_overseas = 0
  AND l.subject = 1
  AND s.data_dt = '2022-05-01'
  AND strftime(s.is_cc_touch_time, '%Y-%m-%d') BETWEEN '2021-07' AND '2022-02'
