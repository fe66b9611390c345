-- Per lead: first and last trial level, booking rank and distinct finish and attendance times.
WITH b AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id
            ORDER BY created_time ASC NULLS LAST, leads_id ASC NULLS LAST, levels ASC NULLS LAST) AS rnn1,
        row_number() OVER (PARTITION BY user_id
            ORDER BY created_time DESC NULLS LAST, leads_id DESC NULLS LAST, levels DESC NULLS LAST) AS rnn2
    FROM class_bookings
    WHERE data_dt = '2022-05-01' AND course_type = 4 AND student_classroom_status = 1
      AND student_appointed_time IS NOT NULL
)
SELECT leads_id,
    max(CASE WHEN rnn1 = 1 THEN levels END) AS fst_apt_level,
    max(CASE WHEN rnn2 = 1 THEN levels END) AS lst_apt_level,
    max(rnn1) AS apt_times,
    count(DISTINCT valid_finish_time) AS fin_times,
    count(DISTINCT attend_time) AS atd_times
FROM b
GROUP BY leads_id
