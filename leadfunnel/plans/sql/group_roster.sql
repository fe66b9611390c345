-- Founder rows with running founding count and the member list of the group.
WITH heads AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY user_id
            ORDER BY created_time ASC NULLS LAST, group_id ASC NULLS LAST, sku_code ASC NULLS LAST,
                     group_success ASC NULLS LAST, chi ASC NULLS LAST
        ) AS found_rnn
    FROM paid_participations
    WHERE identity = '团长'
),
lists AS (
    SELECT group_id, sku_code, list(user_id ORDER BY user_id) FILTER (WHERE user_id IS NOT NULL) AS member_id
    FROM paid_participations
    WHERE identity = '团员'
    GROUP BY group_id, sku_code
)
SELECT DISTINCT h.group_id, h.mon, h.sku_code, h.user_id AS founder_id, h.group_success, h.chi, h.found_rnn, l.member_id
FROM heads h
LEFT JOIN lists l ON l.group_id = h.group_id
