-- City names under two or more provinces, and the distinct users whose phone city is that name.
WITH m AS (
    SELECT city_name_new, count(DISTINCT province_name) AS provinces
    FROM cities WHERE province_name IS NOT NULL
    GROUP BY city_name_new
    HAVING count(DISTINCT province_name) >= 2
)
SELECT m.city_name_new, m.provinces,
    (SELECT count(DISTINCT u.user_id) FROM app_users u WHERE u.phone_city_name = m.city_name_new) AS users
FROM m
