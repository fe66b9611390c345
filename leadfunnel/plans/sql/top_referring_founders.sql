-- The ten founders with the most referred orders to date in each report month.
SELECT mon, CAST(rank AS INTEGER) AS rank, user_id, referral_orders, referral_leads
FROM (
    SELECT *, row_number() OVER (PARTITION BY mon
        ORDER BY referral_orders DESC NULLS LAST, referral_leads DESC NULLS LAST, user_id ASC) AS rank
    FROM cumulative_referrals
) AS r
WHERE rank <= 10
