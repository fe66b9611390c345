-- Coins issued (types 1, 3, 6, 9) and exchanged (type 2) per user and month since 2020-07.
SELECT user_id,
    CAST(date_trunc('month', created_time) AS DATE) AS mon,
    CAST(sum(CASE WHEN op_type IN (1, 3, 6, 9) THEN op_amount END) AS BIGINT) AS issued,
    CAST(sum(CASE WHEN op_type = 2 THEN op_amount END) AS BIGINT) AS exchanged
FROM (SELECT DISTINCT * FROM coin_ledger) c
WHERE op_type IN (1, 2, 3, 6, 9) AND created_time >= TIMESTAMP '2020-07-01'
GROUP BY 1, 2
