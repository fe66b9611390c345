-- Referred leads per touch month and campaign flag, and how many ordered at all or that month.
SELECT touch_mon, chi,
    count(DISTINCT leads_id) AS leads,
    count(DISTINCT CASE WHEN order_mon IS NOT NULL THEN leads_id END) AS ordered,
    count(DISTINCT CASE WHEN order_mon = touch_mon THEN leads_id END) AS same_month
FROM (SELECT DISTINCT leads_from_user_id, leads_id, chi, touch_mon, order_mon FROM referral_edges) AS e
GROUP BY touch_mon, chi
