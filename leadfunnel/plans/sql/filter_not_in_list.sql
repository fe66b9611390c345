-- Group orders neither cancelled (0) nor refunded (850); NULL status fails NOT IN.
SELECT * FROM group_orders WHERE status NOT IN (0, 850)
