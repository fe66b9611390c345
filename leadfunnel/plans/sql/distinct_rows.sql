-- Each distinct participation row once.
SELECT DISTINCT * FROM group_buy
