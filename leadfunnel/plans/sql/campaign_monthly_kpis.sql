-- Monthly campaign scorecard over the lead months 2021-07 to 2022-01.
WITH months AS (
    SELECT strftime(d, '%Y-%m') AS mon
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-02-01', INTERVAL 1 MONTH) t(d)
),
g AS (
    SELECT mon, count(DISTINCT group_id) AS groups,
        count(DISTINCT CASE WHEN group_success = 1 THEN group_id END) AS succeeded
    FROM group_roster GROUP BY mon
),
l AS (
    SELECT mon, count(DISTINCT leads_id) AS leads,
        count(DISTINCT CASE WHEN invited_by IS NOT NULL THEN leads_id END) AS matched,
        count(DISTINCT CASE WHEN invited_by = 1 THEN leads_id END) AS invited,
        count(DISTINCT CASE WHEN fst_ord_diff IS NOT NULL THEN leads_id END) AS converted
    FROM conversion_features GROUP BY mon
)
SELECT m.mon,
    coalesce(g.groups, 0) AS groups, coalesce(g.succeeded, 0) AS succeeded,
    coalesce(l.leads, 0) AS leads, coalesce(l.matched, 0) AS matched,
    coalesce(l.invited, 0) AS invited, coalesce(l.converted, 0) AS converted
FROM months m
LEFT JOIN g ON g.mon = m.mon
LEFT JOIN l ON l.mon = m.mon
