-- Every full-course purchase with the user's latest touch at or before it.
SELECT o.package_order_id, o.user_id, t.leads_id, t.is_cc_touch_time AS touch_time, t.leads_from_user_id AS referrer_id,
    c.channel_third, k.channel_fifth,
    date_sub('hour', t.is_cc_touch_time, o.pay_time) AS hours
FROM course_orders o
LEFT JOIN (
    SELECT p.package_order_id, l.leads_id, s.is_cc_touch_time, l.leads_from_user_id, l.init_channel_id,
        row_number() OVER (PARTITION BY p.package_order_id ORDER BY s.is_cc_touch_time DESC, l.leads_id DESC) AS place
    FROM course_orders p
    JOIN leads l ON l.user_id = p.user_id
    JOIN lead_snapshots s ON s.leads_id = l.leads_id AND s.data_dt = '2022-05-01' AND s.is_cc_touch_time <= p.pay_time
) t ON t.package_order_id = o.package_order_id AND t.place = 1
LEFT JOIN channels c ON c.channel_id = t.init_channel_id
LEFT JOIN channel_class k ON k.channel_id = t.init_channel_id
WHERE o.course_package_type = '1' AND o.is_short_course = 0 AND o.course_package_teaching_method <> 1
  AND o.pay_time IS NOT NULL AND o.is_mistake_order = 0 AND o.is_test_order = 0 AND o.order_type <> 90
  AND o.subject_type IN (0, 1) AND o.user_id NOT IN (8, 602040)
