-- What was known about each campaign lead's user and referrer right before each touch time.
WITH touches AS (
    SELECT leads_id, is_cc_touch_time AS t, any_value(user_id) AS u, any_value(leads_from_user_id) AS r,
        max(CASE WHEN fst_ord_diff IS NOT NULL THEN 1 ELSE 0 END) AS converted
    FROM funnel_latency
    GROUP BY ALL
),
coins AS (SELECT DISTINCT op_id, user_id, op_type, op_amount, created_time, logged_time FROM coin_ledger),
referred AS (
    SELECT l.leads_id, l.leads_from_user_id AS r, s.is_cc_touch_time AS touched, s.first_order_time AS ordered
    FROM leads l
    JOIN lead_snapshots s ON s.leads_id = l.leads_id AND s.data_dt = '2022-05-01'
    WHERE l.is_overseas = 0 AND l.subject = 1
)
SELECT
    leads_id,
    t AS is_cc_touch_time,
    (SELECT count(DISTINCT p.group_id) FROM paid_participations p WHERE p.user_id = u AND p.created_time < t) AS joined_groups,
    CASE WHEN r IS NOT NULL THEN
        (SELECT count(DISTINCT p.group_id) FROM paid_participations p WHERE p.user_id = r AND p.identity = '团长' AND p.created_time < t)
    END AS founded_groups,
    CASE WHEN r IS NOT NULL THEN
        (SELECT count(DISTINCT o.leads_id) FROM referred o WHERE o.r = x.r AND o.leads_id <> x.leads_id AND o.touched < t)
    END AS ref_leads,
    CASE WHEN r IS NOT NULL THEN
        (SELECT count(DISTINCT o.leads_id) FROM referred o WHERE o.r = x.r AND o.leads_id <> x.leads_id AND o.ordered < t)
    END AS ref_orders,
    (SELECT sum(c.op_amount) FROM coins c WHERE c.user_id = r AND c.op_type IN (1, 3, 6, 9)
        AND c.created_time >= t - INTERVAL 12 MONTH AND c.created_time < t AND c.logged_time < t)::BIGINT AS issued,
    (SELECT sum(c.op_amount) FROM coins c WHERE c.user_id = r AND c.op_type = 2
        AND c.created_time >= t - INTERVAL 12 MONTH AND c.created_time < t AND c.logged_time < t)::BIGINT AS exchanged,
    (SELECT date_sub('day', min(o.pay_time), t) FROM course_orders o WHERE o.user_id = r AND o.pay_time < t
        AND o.course_package_type = '1' AND o.is_short_course = 0 AND o.course_package_teaching_method <> 1
        AND o.is_mistake_order = 0 AND o.is_test_order = 0 AND o.order_type <> 90 AND o.subject_type IN (0, 1)
        AND o.user_id NOT IN (8, 602040)) AS paid_days,
    converted
FROM touches x
