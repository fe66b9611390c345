-- Leads per first and last trial level, and how many attended and finished.
SELECT fst_apt_level, lst_apt_level,
    count(*) AS leads,
    count(CASE WHEN atd_times > 0 THEN 1 END) AS attended,
    count(CASE WHEN fin_times > 0 THEN 1 END) AS finished
FROM trial_summary
GROUP BY fst_apt_level, lst_apt_level
