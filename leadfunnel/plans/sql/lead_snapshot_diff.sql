-- Leads new, removed or changed between the as-of day and the day before, by set difference.
WITH cur AS (SELECT DISTINCT leads_id, is_cc_touch_time, first_connected_time, first_appointed_time, first_attend_time, first_valid_finish_time, first_order_time FROM lead_snapshots WHERE data_dt = '2022-05-01'),
prev AS (SELECT DISTINCT leads_id, is_cc_touch_time, first_connected_time, first_appointed_time, first_attend_time, first_valid_finish_time, first_order_time FROM lead_snapshots WHERE data_dt = '2022-04-30'),
ids AS (SELECT leads_id FROM cur UNION SELECT leads_id FROM prev),
diff AS (
    SELECT leads_id FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev) AS a
    UNION
    SELECT leads_id FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur) AS b
),
labelled AS (
    SELECT i.leads_id,
        CASE
            WHEN i.leads_id IN (SELECT leads_id FROM cur) AND i.leads_id NOT IN (SELECT leads_id FROM prev) THEN 'new'
            WHEN i.leads_id NOT IN (SELECT leads_id FROM cur) AND i.leads_id IN (SELECT leads_id FROM prev) THEN 'removed'
            WHEN i.leads_id IN (SELECT leads_id FROM diff) THEN 'changed'
        END AS change,
        EXISTS (SELECT 1 FROM cur c WHERE c.leads_id = i.leads_id AND c.first_order_time IS NOT NULL)
            AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.leads_id = i.leads_id AND p.first_order_time IS NOT NULL)
            AS new_order
    FROM ids i
)
SELECT leads_id, change, new_order FROM labelled WHERE change IS NOT NULL
