-- Enrolled users per class level at each report month start.
SELECT mon, level, count(DISTINCT user_id) AS users FROM enrolment_level GROUP BY mon, level
