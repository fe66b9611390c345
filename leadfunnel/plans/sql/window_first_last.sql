-- Active as-of trial bookings ranked within each user from the earliest and the latest.
SELECT booking_id, leads_id, user_id, levels, created_time,
    row_number() OVER (PARTITION BY user_id
        ORDER BY created_time ASC NULLS LAST, leads_id ASC NULLS LAST, levels ASC NULLS LAST,
                 booking_id ASC NULLS LAST) AS rnn1,
    row_number() OVER (PARTITION BY user_id
        ORDER BY created_time DESC NULLS LAST, leads_id DESC NULLS LAST, levels DESC NULLS LAST,
                 booking_id DESC NULLS LAST) AS rnn2
FROM class_bookings
WHERE data_dt = '2022-05-01' AND course_type = 4 AND student_classroom_status = 1
  AND student_appointed_time IS NOT NULL
