-- Founders' referred leads and orders to date per report month, by distinct counts.
WITH founders AS (
    SELECT DISTINCT user_id FROM paid_participations WHERE identity = '团长'
)
SELECT e.leads_from_user_id AS user_id, e.mon,
    count(DISTINCT CASE WHEN e.touch_mon <= e.mon THEN e.leads_id END) AS referral_leads,
    count(DISTINCT CASE WHEN e.order_mon <= e.mon THEN e.leads_id END) AS referral_orders,
    count(DISTINCT CASE WHEN e.chi = 1 AND e.touch_mon <= e.mon THEN e.leads_id END) AS referral_group_leads,
    count(DISTINCT CASE WHEN e.chi = 1 AND e.order_mon <= e.mon THEN e.leads_id END) AS referral_group_orders
FROM referral_edges e
JOIN founders f ON f.user_id = e.leads_from_user_id
GROUP BY e.leads_from_user_id, e.mon
