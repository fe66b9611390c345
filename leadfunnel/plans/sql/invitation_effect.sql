-- Conversion of founder-invited leads against other members' leads of the same stratum, per month.
WITH leads_once AS (
    SELECT mon, channel_fifth, leads_city_level, founder_lifetime, leads_id,
        max(invited_by) AS invited, max(CASE WHEN fst_ord_diff IS NULL THEN 0 ELSE 1 END) AS converted
    FROM conversion_features WHERE invited_by IS NOT NULL
    GROUP BY ALL
), strata AS (
    SELECT mon, count(*) FILTER (invited = 1) AS m, count(*) FILTER (invited = 0) AS n,
        avg(converted) FILTER (invited = 1) AS p, avg(converted) FILTER (invited = 0) AS q
    FROM leads_once GROUP BY mon, channel_fifth, leads_city_level, founder_lifetime
), weighted AS (
    SELECT *, m / nullif(sum(m) FILTER (m > 0 AND n > 0) OVER (PARTITION BY mon), 0) AS w, m > 0 AND n > 0 AS paired FROM strata
)
SELECT mon, CAST(sum(m) AS BIGINT) AS invited, CAST(coalesce(sum(m) FILTER (paired), 0) AS BIGINT) AS matched,
    sum(w * p) FILTER (paired) AS invited_rate,
    sum(w * q) FILTER (paired) AS expected_rate,
    sqrt(sum(w * w * (p * (1 - p) / m + q * (1 - q) / n)) FILTER (paired)) AS std_error
FROM weighted GROUP BY mon
