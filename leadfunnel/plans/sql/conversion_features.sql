-- The 34-column conversion feature table.
WITH attributed AS (
    SELECT f.*, r.group_id, r.founder_id, r.found_rnn, r.group_success,
        CASE WHEN r.group_id IS NULL THEN NULL WHEN f.leads_from_user_id = r.founder_id THEN 1 ELSE 0 END AS invited_by
    FROM funnel_latency f
    LEFT JOIN group_roster r ON r.mon = f.mon AND list_contains(r.member_id, f.user_id)
),
lead_geo AS (
    SELECT user_id,
        CASE WHEN overseas_customers = 1 THEN 99 ELSE city_level END AS leads_city_level,
        CASE WHEN overseas_customers = 1 THEN '海外' ELSE province_name END AS leads_province_name,
        channel_id, regist_time
    FROM user_geo_profile
)
SELECT DISTINCT
    a.leads_id, a.mon, a.is_cc_touch_time, a.user_id, a.leads_from_user_id, a.invited_by,
    a.found_rnn AS founder_grouping_times, a.group_success,
    p.city_level AS founder_city_level, p.province_name AS founder_province_name,
    p.cls_max_level AS founder_cls_max_level, p.lifetime AS founder_lifetime,
    p.lifetime_detail AS founder_lifetime_detail,
    p.ref_leads AS founrder_ref_leads, p.ref_ords AS founrder_ref_ords,
    p.ref_group_leads AS founrder_ref_group_leads, p.ref_group_ords AS founrder_ref_group_ords,
    p.avg_issued_coin AS founder_avg_issued_coin, p.avg_exchanged_coin AS founder_avg_exchanged_coin,
    g.leads_city_level, g.leads_province_name, a.channel_fifth,
    CASE WHEN a.init_channel_id = g.channel_id THEN 1 ELSE 0 END AS leads_chi_eql_reg,
    date_sub('hour', a.is_cc_touch_time, g.regist_time) AS fst_reg_diff,
    a.fst_net_diff, a.fst_apt_diff, a.fst_atd_diff, a.fst_fin_diff,
    t.apt_times, t.fst_apt_level, t.lst_apt_level, t.fin_times, t.atd_times,
    a.fst_ord_diff
FROM attributed a
LEFT JOIN founder_monthly_panel p ON p.founder_id = a.founder_id AND p.mon = a.mon
LEFT JOIN lead_geo g ON g.user_id = a.user_id
LEFT JOIN trial_summary t ON t.leads_id = a.leads_id
