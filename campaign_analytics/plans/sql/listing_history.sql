-- Per cleaned listing: whether the SKU was listed before in (start, campaign_id) order, and when.
SELECT sku, campaign_id, name, start,
       CAST(row_number() OVER w > 1 AS INTEGER) AS previously_sold,
       lag(start) OVER w AS lag_start
FROM @campaign_listings@ l
WINDOW w AS (PARTITION BY sku ORDER BY start, campaign_id)
