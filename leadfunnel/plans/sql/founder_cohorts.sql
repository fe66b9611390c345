-- Founders per first-founding month, and how many found again in each later report month.
WITH cohorts AS (
    SELECT founder_id, min(mon) AS cohort FROM group_roster WHERE found_rnn = 1 GROUP BY founder_id
),
months AS (
    SELECT strftime(d, '%Y-%m') AS mon
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH) t(d)
),
act AS (SELECT DISTINCT founder_id, mon FROM group_roster)
SELECT c.cohort, m.mon,
    count(DISTINCT c.founder_id) AS founders,
    count(DISTINCT CASE WHEN a.founder_id IS NOT NULL THEN c.founder_id END) AS active
FROM cohorts c
JOIN months m ON m.mon >= c.cohort
LEFT JOIN act a ON a.founder_id = c.founder_id AND a.mon = m.mon
GROUP BY c.cohort, m.mon
