-- Months since the first purchase per user and report month 2021-07 to 2022-01.
WITH months AS (
    SELECT strftime(d, '%Y-%m') AS mon, CAST(d AS DATE) AS d
    FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2022-02-01', INTERVAL 1 MONTH) t(d)
),
paired AS (
    SELECT f.user_id, m.mon, f.pay_date, date_diff('month', CAST(f.pay_mon AS DATE), m.d) AS lc
    FROM first_paid_order f
    JOIN months m ON m.d >= CAST(f.pay_mon AS DATE)
)
SELECT user_id,
    CASE WHEN lc = 0 THEN 'M0' WHEN lc <= 2 THEN 'M1-M2' WHEN lc <= 6 THEN 'M3-M6' ELSE 'M7+' END AS lifetime,
    lc AS lifecycle,
    mon,
    pay_date
FROM paired
