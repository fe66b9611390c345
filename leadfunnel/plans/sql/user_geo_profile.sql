-- Users with city tier and province looked up by the exact phone city name.
SELECT DISTINCT u.user_id, u.overseas_customers, c.city_level_new AS city_level, c.province_name,
    u.phone_city_name, u.regist_time, u.channel_id
FROM app_users u
LEFT JOIN cities c ON c.city_name_new = u.phone_city_name
