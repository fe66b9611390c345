-- Runs of successive snapshot days with an unchanged plan: a row starts a run unless the plan had the same values on the snapshot day before.
WITH rows AS (
    SELECT DISTINCT plan_id, data_dt, user_id, grade, deleted, la_id, status, subject
    FROM service_plans
    WHERE regexp_full_match(data_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND strftime(try_strptime(data_dt, '%Y-%m-%d'), '%Y-%m-%d') = data_dt
),
days AS (SELECT data_dt, lag(data_dt) OVER (ORDER BY data_dt) AS before, lead(data_dt) OVER (ORDER BY data_dt) AS after FROM (SELECT DISTINCT data_dt FROM rows)),
dated AS (SELECT r.*, d.before, d.after FROM rows r JOIN days d USING (data_dt)),
starts AS (
    SELECT a.* FROM dated a
    WHERE NOT EXISTS (
        SELECT 1 FROM rows b
        WHERE b.plan_id = a.plan_id AND b.data_dt = a.before
          AND (b.user_id, b.grade, b.deleted, b.la_id, b.status, b.subject)
              IS NOT DISTINCT FROM (a.user_id, a.grade, a.deleted, a.la_id, a.status, a.subject)
    )
),
ends AS (
    SELECT a.* FROM dated a
    WHERE NOT EXISTS (
        SELECT 1 FROM rows b
        WHERE b.plan_id = a.plan_id AND b.data_dt = a.after
          AND (b.user_id, b.grade, b.deleted, b.la_id, b.status, b.subject)
              IS NOT DISTINCT FROM (a.user_id, a.grade, a.deleted, a.la_id, a.status, a.subject)
    )
)
SELECT s.plan_id, s.data_dt AS valid_from,
    (SELECT arg_min(e.after, e.data_dt) FROM ends e WHERE e.plan_id = s.plan_id AND e.data_dt >= s.data_dt) AS valid_to,
    s.user_id, s.grade, s.deleted, s.la_id, s.status, s.subject
FROM starts s
