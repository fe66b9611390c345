-- Each user's distinct founder rows numbered in time order.
SELECT gb_id, user_id, group_id, created_time,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY created_time ASC NULLS LAST, group_id ASC NULLS LAST, sku_code ASC NULLS LAST,
                 group_status ASC NULLS LAST, gb_id ASC NULLS LAST
    ) AS seq
FROM (SELECT DISTINCT * FROM group_buy) AS g
WHERE identity = 0
