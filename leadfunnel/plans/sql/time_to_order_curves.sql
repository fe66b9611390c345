-- Kaplan-Meier estimate of the share of campaign leads without an order, per channel class and day after the touch.
WITH entries AS (
    SELECT channel_fifth,
        coalesce(min(fst_ord_diff) // 24, date_sub('day', is_cc_touch_time, TIMESTAMP '2022-05-02')) AS day,
        min(fst_ord_diff) IS NOT NULL AS has_order
    FROM funnel_latency
    GROUP BY leads_id, is_cc_touch_time, channel_fifth
    HAVING min(fst_ord_diff) IS NULL OR min(fst_ord_diff) >= 0
),
days AS (
    SELECT d.channel_fifth, d.day,
        (SELECT count(*) FROM entries e WHERE e.channel_fifth = d.channel_fifth AND e.day >= d.day) AS at_risk,
        d.ordered
    FROM (SELECT channel_fifth, day, count(*) AS ordered FROM entries WHERE has_order GROUP BY ALL) d
)
SELECT a.channel_fifth, a.day, a.at_risk, a.ordered,
    (SELECT product(1 - b.ordered / b.at_risk) FROM days b WHERE b.channel_fifth = a.channel_fifth AND b.day <= a.day) AS remaining
FROM days a
