-- Role label and group outcome for every distinct participation row.
SELECT
    gb_id,
    identity,
    CASE identity WHEN 0 THEN '团长' WHEN 1 THEN '团员' ELSE 'others' END AS role,
    group_status,
    CASE group_status WHEN 0 THEN -1 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS group_success
FROM (SELECT DISTINCT * FROM group_buy) AS g
