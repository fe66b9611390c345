-- Lead snapshot rows of the as-of day exactly, repeats kept.
SELECT * FROM lead_snapshots WHERE data_dt = '2022-05-01'
