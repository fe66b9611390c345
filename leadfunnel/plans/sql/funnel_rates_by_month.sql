-- Leads reaching each milestone, and the order rate, per touch month and channel class.
SELECT mon, channel_fifth,
    count(DISTINCT leads_id) AS leads,
    count(DISTINCT CASE WHEN fst_net_diff IS NOT NULL THEN leads_id END) AS connected,
    count(DISTINCT CASE WHEN fst_apt_diff IS NOT NULL THEN leads_id END) AS appointed,
    count(DISTINCT CASE WHEN fst_atd_diff IS NOT NULL THEN leads_id END) AS attended,
    count(DISTINCT CASE WHEN fst_fin_diff IS NOT NULL THEN leads_id END) AS finished,
    count(DISTINCT CASE WHEN fst_ord_diff IS NOT NULL THEN leads_id END) AS ordered,
    count(DISTINCT CASE WHEN fst_ord_diff IS NOT NULL THEN leads_id END) / count(DISTINCT leads_id) AS order_rate
FROM funnel_latency
GROUP BY mon, channel_fifth
