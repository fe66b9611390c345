-- Founder features per report month, one row per founder profile.
WITH founders AS (
    SELECT DISTINCT user_id AS founder_id FROM paid_participations WHERE identity = '团长'
),
months AS (
    SELECT strftime(d, '%Y-%m') AS mon
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH) t(d)
),
geo AS (
    SELECT user_id AS founder_id,
        CASE WHEN overseas_customers = 1 THEN 99 ELSE city_level END AS city_level,
        CASE WHEN overseas_customers = 1 THEN '海外' ELSE province_name END AS province_name
    FROM user_geo_profile
)
SELECT f.founder_id, m.mon, g.city_level, g.province_name,
    e.level AS cls_max_level,
    l.lifetime, l.lifecycle AS lifetime_detail,
    r.referral_leads AS ref_leads, r.referral_orders AS ref_ords,
    r.referral_group_leads AS ref_group_leads, r.referral_group_orders AS ref_group_ords,
    c.issued AS avg_issued_coin, c.exchanged AS avg_exchanged_coin
FROM founders f
CROSS JOIN months m
LEFT JOIN geo g ON g.founder_id = f.founder_id
LEFT JOIN enrolment_level e ON e.user_id = f.founder_id AND e.mon = m.mon
LEFT JOIN lifecycle_by_month l ON l.user_id = f.founder_id AND l.mon = m.mon
LEFT JOIN cumulative_referrals r ON r.user_id = f.founder_id AND r.mon = m.mon
LEFT JOIN trailing_coin_average c ON c.user_id = f.founder_id AND c.mon = m.mon
