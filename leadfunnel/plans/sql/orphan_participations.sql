-- Distinct participations whose order or product cannot be found, one row per problem.
WITH gb AS (SELECT DISTINCT * FROM group_buy)
SELECT gb_id, order_id, sku_code, 'no_order' AS reason
FROM gb WHERE NOT EXISTS (SELECT 1 FROM group_orders o WHERE o.id = gb.order_id)
UNION ALL
SELECT gb_id, order_id, sku_code, 'no_product' AS reason
FROM gb WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku_code = gb.sku_code)
