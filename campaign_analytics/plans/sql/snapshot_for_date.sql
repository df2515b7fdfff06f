-- Snapshot rows of the newest snapshot date before today, repeats kept.
SELECT * FROM product_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots WHERE snapshot_date < current_date)
