-- Referred domestic maths leads of the as-of snapshot, repeated for each report month.
WITH facts AS (
    SELECT DISTINCT
        l.leads_from_user_id,
        l.leads_id,
        CASE WHEN c.channel_id IS NOT NULL THEN 1 END AS chi,
        strftime(s.is_cc_touch_time, '%Y-%m') AS touch_mon,
        strftime(s.first_order_time, '%Y-%m') AS order_mon
    FROM leads l
    JOIN lead_snapshots s ON s.leads_id = l.leads_id AND s.data_dt = '2022-05-01'
    LEFT JOIN channels c ON c.channel_id = l.init_channel_id AND c.channel_third = '主课时拼团'
    WHERE l.is_overseas = 0 AND l.subject = 1 AND l.leads_from_user_id IS NOT NULL
),
months AS (
    SELECT strftime(d, '%Y-%m') AS mon
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH) t(d)
)
SELECT DISTINCT f.leads_from_user_id, m.mon, f.leads_id, f.chi, f.touch_mon, f.order_mon
FROM facts f CROSS JOIN months m
