-- Each lead's earliest active as-of trial booking, ties to the smallest booking id.
SELECT leads_id, booking_id, created_time, levels
FROM (
    SELECT *, row_number() OVER (PARTITION BY leads_id
        ORDER BY created_time ASC NULLS LAST, booking_id ASC NULLS LAST) AS rn
    FROM class_bookings
    WHERE data_dt = '2022-05-01' AND course_type = 4 AND student_classroom_status = 1
      AND student_appointed_time IS NOT NULL
) AS b
WHERE rn = 1
