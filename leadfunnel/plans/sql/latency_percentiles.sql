-- Nearest-rank median and 90th percentile of hours to connection and to order.
WITH net AS (
    SELECT mon, channel_fifth, fst_net_diff AS x,
        row_number() OVER (PARTITION BY mon, channel_fifth ORDER BY fst_net_diff) AS rn,
        count(*) OVER (PARTITION BY mon, channel_fifth) AS n
    FROM funnel_latency WHERE fst_net_diff IS NOT NULL
),
ord AS (
    SELECT mon, channel_fifth, fst_ord_diff AS x,
        row_number() OVER (PARTITION BY mon, channel_fifth ORDER BY fst_ord_diff) AS rn,
        count(*) OVER (PARTITION BY mon, channel_fifth) AS n
    FROM funnel_latency WHERE fst_ord_diff IS NOT NULL
),
net_p AS (
    SELECT mon, channel_fifth, max(n) AS n,
        min(CASE WHEN rn * 100 >= n * 50 THEN x END) AS p50,
        min(CASE WHEN rn * 100 >= n * 90 THEN x END) AS p90
    FROM net GROUP BY mon, channel_fifth
),
ord_p AS (
    SELECT mon, channel_fifth, max(n) AS n,
        min(CASE WHEN rn * 100 >= n * 50 THEN x END) AS p50,
        min(CASE WHEN rn * 100 >= n * 90 THEN x END) AS p90
    FROM ord GROUP BY mon, channel_fifth
),
g AS (SELECT DISTINCT mon, channel_fifth FROM funnel_latency)
SELECT g.mon, g.channel_fifth,
    coalesce(a.n, 0) AS n_net, a.p50 AS net_p50, a.p90 AS net_p90,
    coalesce(b.n, 0) AS n_ord, b.p50 AS ord_p50, b.p90 AS ord_p90
FROM g
LEFT JOIN net_p a ON a.mon = g.mon AND a.channel_fifth = g.channel_fifth
LEFT JOIN ord_p b ON b.mon = g.mon AND b.channel_fifth = g.channel_fifth
