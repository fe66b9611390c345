-- Orders, buyers and money of campaign group buys per payment month and sales channel.
WITH campaign AS (
    SELECT DISTINCT gb.order_id
    FROM group_buy gb
    JOIN products p ON p.sku_code = gb.sku_code
    WHERE strpos(p.spu_name, '15节思维训练课') > 0
),
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY pay_time DESC, status DESC, pay_amount_cents DESC NULLS LAST, channel_id DESC NULLS LAST, user_id DESC NULLS LAST
    ) AS place
    FROM group_orders
    WHERE pay_time IS NOT NULL AND status IS NOT NULL AND status <> 0
)
SELECT
    strftime(v.pay_time, '%Y-%m') AS mon,
    c.channel_third,
    count(*) AS orders,
    count(DISTINCT v.user_id) AS buyers,
    sum(v.pay_amount_cents)::BIGINT AS paid_cents,
    count(*) FILTER (v.status = 850) AS refunded_orders,
    coalesce(sum(v.pay_amount_cents) FILTER (v.status = 850), 0)::BIGINT AS refunded_cents
FROM versions v
JOIN campaign ON campaign.order_id = v.id
LEFT JOIN channels c ON c.channel_id = v.channel_id
WHERE v.place = 1
GROUP BY ALL
