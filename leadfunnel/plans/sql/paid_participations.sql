-- Paid participations of campaign-product group buys, with decoded role and outcome.
SELECT DISTINCT
    gb.user_id,
    strftime(gb.created_time, '%Y-%m') AS mon,
    gb.created_time,
    CASE gb.identity WHEN 0 THEN '团长' WHEN 1 THEN '团员' ELSE 'others' END AS identity,
    gb.group_id,
    gb.sku_code,
    p.spu_name,
    CASE gb.group_status WHEN 0 THEN -1 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS group_success,
    o.channel_id AS chi
FROM group_buy gb
JOIN group_orders o ON o.id = gb.order_id
JOIN products p ON p.sku_code = gb.sku_code
WHERE o.status IS NOT NULL
  AND o.status NOT IN (0, 850)
  AND o.pay_time IS NOT NULL
  AND strpos(p.spu_name, '15节思维训练课') > 0
