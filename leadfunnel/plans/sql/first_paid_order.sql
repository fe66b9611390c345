-- Each user's first qualifying full-course purchase.
SELECT user_id,
    strftime(min(pay_time), '%Y-%m-01') AS pay_mon,
    strftime(min(pay_time), '%Y-%m-%d') AS pay_date
FROM course_orders
WHERE course_package_type = '1'
  AND is_short_course = 0
  AND course_package_teaching_method <> 1
  AND pay_time IS NOT NULL
  AND is_mistake_order = 0
  AND is_test_order = 0
  AND order_type <> 90
  AND subject_type IN (0, 1)
  AND user_id NOT IN (8, 602040)
GROUP BY user_id
