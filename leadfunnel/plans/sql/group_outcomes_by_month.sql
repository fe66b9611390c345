-- Groups, founders, first-time founders and distinct members per founding month and outcome.
WITH m AS (
    SELECT r.mon, r.group_success, u.member
    FROM group_roster r, unnest(r.member_id) AS u(member)
)
SELECT r.mon, r.group_success,
    count(DISTINCT r.group_id) AS groups,
    count(DISTINCT r.founder_id) AS founders,
    count(DISTINCT CASE WHEN r.found_rnn = 1 THEN r.founder_id END) AS first_time_founders,
    (SELECT count(DISTINCT m.member) FROM m
     WHERE m.mon = r.mon AND m.group_success IS NOT DISTINCT FROM r.group_success) AS members
FROM group_roster r
GROUP BY r.mon, r.group_success
