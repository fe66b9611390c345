-- Users and buyers per order of first steps before the first full-course purchase.
WITH paid AS (
    SELECT user_id, min(pay_time) AS pay_time FROM course_orders
    WHERE course_package_type = '1' AND is_short_course = 0 AND course_package_teaching_method <> 1
      AND pay_time IS NOT NULL AND is_mistake_order = 0 AND is_test_order = 0 AND order_type <> 90
      AND subject_type IN (0, 1) AND user_id NOT IN (8, 602040)
    GROUP BY user_id
), steps(user_id, place, step, made) AS (
    SELECT user_id, 1, 'found', created_time FROM paid_participations WHERE identity = '团长'
    UNION ALL SELECT user_id, 2, 'join', created_time FROM paid_participations WHERE identity = '团员'
    UNION ALL SELECT leads_from_user_id, 3, 'refer', created_time FROM leads WHERE leads_from_user_id <> user_id
    UNION ALL SELECT l.user_id, 4, 'touch', s.is_cc_touch_time
        FROM leads l JOIN lead_snapshots s ON s.leads_id = l.leads_id AND s.data_dt = '2022-05-01'
    UNION ALL SELECT user_id, 5, 'trial', attend_time FROM class_bookings
        WHERE data_dt = '2022-05-01' AND course_type = 4 AND student_classroom_status = 1 AND student_appointed_time IS NOT NULL
    UNION ALL SELECT user_id, 6, 'exchange', created_time FROM coin_ledger WHERE op_type = 2
), firsts AS (
    SELECT s.user_id, s.place, s.step, min(s.made) AS made
    FROM steps s LEFT JOIN paid p ON p.user_id = s.user_id
    WHERE s.made IS NOT NULL AND (p.pay_time IS NULL OR s.made < p.pay_time)
    GROUP BY ALL
), paths AS (
    SELECT user_id, string_agg(step, '>' ORDER BY made, place) AS path FROM firsts GROUP BY user_id
)
SELECT coalesce(f.path, '') AS path, count(*) AS users, count(p.user_id) AS buyers
FROM app_users u LEFT JOIN paths f ON f.user_id = u.user_id LEFT JOIN paid p ON p.user_id = u.user_id
GROUP BY 1
