-- Channel class by ordered, unanchored rules on the upper-cased five-level value.
SELECT channel_id,
    CASE
        WHEN regexp_matches(upper(channel_five_value), 'CC|H5') THEN '直链'
        WHEN regexp_matches(upper(channel_five_value), 'PUSH') THEN 'push'
        ELSE '家长端'
    END AS channel_fifth
FROM channels
