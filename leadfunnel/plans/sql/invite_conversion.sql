-- Leads and conversions by founder invitation and group outcome per touch month.
SELECT mon, invited_by, group_success,
    count(DISTINCT leads_id) AS leads,
    count(DISTINCT CASE WHEN fst_ord_diff IS NOT NULL THEN leads_id END) AS converted,
    count(DISTINCT CASE WHEN fst_ord_diff IS NOT NULL THEN leads_id END) / count(DISTINCT leads_id) AS rate
FROM conversion_features
GROUP BY mon, invited_by, group_success
