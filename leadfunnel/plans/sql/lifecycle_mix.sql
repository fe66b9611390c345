-- Paying users per lifecycle bucket and report month.
SELECT mon, lifetime, count(DISTINCT user_id) AS users FROM lifecycle_by_month GROUP BY mon, lifetime
