-- Founders' mean monthly coin flow over the 13 months ending at each report month.
WITH founders AS (
    SELECT DISTINCT user_id FROM paid_participations WHERE identity = '团长'
),
flows AS (
    SELECT * FROM monthly_coin_flow WHERE user_id IN (SELECT user_id FROM founders)
),
months AS (
    SELECT strftime(d, '%Y-%m') AS mon, CAST(d AS DATE) AS d
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH) t(d)
),
users AS (SELECT DISTINCT user_id FROM flows)
SELECT u.user_id, m.mon,
    avg(CASE WHEN date_diff('month', fl.mon, m.d) BETWEEN 0 AND 12 THEN fl.issued END) AS issued,
    avg(CASE WHEN date_diff('month', fl.mon, m.d) BETWEEN 0 AND 12 THEN fl.exchanged END) AS exchanged
FROM users u
CROSS JOIN months m
LEFT JOIN flows fl ON fl.user_id = u.user_id
GROUP BY u.user_id, m.mon
