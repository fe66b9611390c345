-- As-of snapshot rows whose touch day string lies between the bare month strings.
SELECT leads_id, is_cc_touch_time
FROM lead_snapshots
WHERE data_dt = '2022-05-01'
  AND strftime(is_cc_touch_time, '%Y-%m-%d') BETWEEN '2021-07' AND '2022-02'
