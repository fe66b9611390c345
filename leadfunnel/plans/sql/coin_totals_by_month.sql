-- Total coins issued and exchanged per month, and the users active each way.
SELECT mon,
    count(issued) AS issuers,
    count(exchanged) AS exchangers,
    CAST(sum(issued) AS BIGINT) AS issued,
    CAST(sum(exchanged) AS BIGINT) AS exchanged
FROM monthly_coin_flow
GROUP BY mon
