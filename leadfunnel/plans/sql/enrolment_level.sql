-- Level from the highest grade of active plans on the first day of each report month.
WITH top AS (
    SELECT data_dt, user_id, max(grade) AS g
    FROM service_plans
    WHERE data_dt IN ('2021-07-01', '2021-08-01', '2021-09-01', '2021-10-01',
                      '2021-11-01', '2021-12-01', '2022-01-01', '2022-02-01')
      AND deleted = 0 AND la_id <> 0 AND status = 1 AND subject IN (0, 1)
    GROUP BY data_dt, user_id
)
SELECT substr(data_dt, 1, 7) AS mon, user_id,
    CASE WHEN g BETWEEN 0 AND 6 THEN g WHEN g = 7 THEN 1 WHEN g = 8 THEN 7 WHEN g IN (9, 10) THEN 8 ELSE -999 END AS level
FROM top
