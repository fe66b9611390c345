-- Member lists per group and SKU, sorted, one entry per distinct member participation.
SELECT group_id, sku_code, list(user_id ORDER BY user_id) AS member_id, count(*) AS n_members
FROM paid_participations
WHERE identity = '团员'
GROUP BY group_id, sku_code
