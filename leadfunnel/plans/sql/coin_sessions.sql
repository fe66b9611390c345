-- Operations of a user that follow each other by at most 30 minutes, with the coins they moved.
WITH marked AS (
    SELECT *, CASE WHEN created_time - lag(created_time) OVER (PARTITION BY user_id ORDER BY created_time, op_id)
        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM (SELECT DISTINCT * FROM coin_ledger) c
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY created_time, op_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM marked
)
SELECT user_id, min(created_time) AS started, max(created_time) AS ended, count(*) AS operations,
    CAST(sum(CASE WHEN op_type IN (1, 3, 6, 9) THEN op_amount END) AS BIGINT) AS issued,
    CAST(sum(CASE WHEN op_type = 2 THEN op_amount END) AS BIGINT) AS exchanged
FROM numbered
GROUP BY user_id, session_no
