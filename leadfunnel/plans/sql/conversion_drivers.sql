-- Leads, conversions and weight of evidence per feature and value or tenth of values.
WITH f AS (SELECT * FROM conversion_features),
labels AS (SELECT leads_id, max(CASE WHEN fst_ord_diff IS NOT NULL THEN 1 ELSE 0 END) AS converted FROM f GROUP BY leads_id),
texts AS (
    SELECT leads_id, feature, bin
    FROM (SELECT leads_id, COLUMNS(* EXCLUDE leads_id)::VARCHAR FROM f)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (
        invited_by, group_success, founder_city_level, founder_province_name, founder_cls_max_level, founder_lifetime,
        leads_city_level, leads_province_name, channel_fifth, leads_chi_eql_reg, fst_apt_level, lst_apt_level
    ))
),
numbers AS (
    SELECT leads_id, feature, value
    FROM (SELECT leads_id, COLUMNS(* EXCLUDE (leads_id, mon, is_cc_touch_time, founder_province_name, leads_province_name, founder_lifetime, channel_fifth))::DOUBLE FROM f)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        founder_grouping_times, founder_lifetime_detail, founrder_ref_leads, founrder_ref_ords, founrder_ref_group_leads,
        founrder_ref_group_ords, founder_avg_issued_coin, founder_avg_exchanged_coin, fst_reg_diff, fst_net_diff,
        fst_apt_diff, fst_atd_diff, fst_fin_diff, apt_times, fin_times, atd_times
    ))
),
pairs AS (SELECT DISTINCT feature, leads_id, value FROM numbers),
ranked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN
        1 + (10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)) // count(value) OVER (PARTITION BY feature)
    END AS bin
    FROM pairs
),
placed AS (
    SELECT feature, bin, NULL::DOUBLE AS low, leads_id FROM texts
    UNION
    SELECT feature, bin::VARCHAR, min(value) OVER (PARTITION BY feature, bin), leads_id FROM ranked
),
bins AS (
    SELECT feature, bin, low, count(*) AS leads, sum(converted)::BIGINT AS converted
    FROM placed JOIN labels USING (leads_id) GROUP BY ALL
),
sums AS (SELECT feature, sum(leads) AS l, sum(converted) AS c FROM bins GROUP BY feature),
weighed AS (
    SELECT bins.*, (converted + 0.5) / (c + 0.5) AS p, (leads - converted + 0.5) / (l - c + 0.5) AS q FROM bins JOIN sums USING (feature)
)
SELECT feature, bin, low, leads, converted, ln(p / q)::DOUBLE AS evidence,
    (sum((p - q) * ln(p / q)) OVER (PARTITION BY feature))::DOUBLE AS strength
FROM weighed
