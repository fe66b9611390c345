-- Enrolment plan rows taken on the first day of a report month (2021-07 to 2022-02).
SELECT * FROM service_plans
WHERE data_dt IN ('2021-07-01', '2021-08-01', '2021-09-01', '2021-10-01',
                  '2021-11-01', '2021-12-01', '2022-01-01', '2022-02-01')
