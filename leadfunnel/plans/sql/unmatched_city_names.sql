-- Users whose phone city matches no city exactly, with the smallest city equal after trim and case folding.
SELECT u.user_id, u.phone_city_name,
    (SELECT min(c.city_name_new) FROM cities c
     WHERE lower(regexp_replace(c.city_name_new, '^\s+|\s+$', '', 'g'))
         = lower(regexp_replace(u.phone_city_name, '^\s+|\s+$', '', 'g'))) AS suggested
FROM app_users u
WHERE u.phone_city_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_name_new = u.phone_city_name)
