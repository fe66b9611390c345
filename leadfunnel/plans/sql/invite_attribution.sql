-- Leads matched to roster rows of the touch month whose member list holds the lead's user.
SELECT DISTINCT
    f.leads_id, f.user_id, f.leads_from_user_id, f.mon, f.is_cc_touch_time,
    r.group_id, r.founder_id, r.found_rnn, r.group_success,
    CASE WHEN r.group_id IS NULL THEN NULL WHEN f.leads_from_user_id = r.founder_id THEN 1 ELSE 0 END AS invited_by
FROM funnel_latency f
LEFT JOIN group_roster r ON r.mon = f.mon AND list_contains(r.member_id, f.user_id)
