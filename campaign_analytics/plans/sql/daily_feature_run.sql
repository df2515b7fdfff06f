-- Row counts of the four tables the daily run writes for the run date.
WITH as_of AS (SELECT max(snapshot_date) AS d FROM product_snapshots WHERE snapshot_date < current_date)
SELECT 'campaign_listings' AS table_name, (SELECT d FROM as_of) AS as_of, count(*) AS row_count
FROM @campaign_listings@ a
UNION ALL SELECT 'product_features', (SELECT d FROM as_of), count(*) FROM @product_features@ b
UNION ALL SELECT 'listing_features', (SELECT d FROM as_of), count(*) FROM @listing_features@ c
UNION ALL SELECT 'campaign_features', (SELECT d FROM as_of), count(*) FROM @campaign_features@ e
