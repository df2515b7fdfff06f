-- Cleaned listings left-joined to the run date's features on the exact SKU, with UTC year and duration.
SELECT l.sku, l.campaign_id, l.name, l.type, l.start, l.stop, l.product_id, l.retail_price, l.sale_price,
       l.available_units, l.is_deleted, l.modified_ts,
       f.* EXCLUDE (sku),
       CAST(year(timezone('UTC', l.start)) AS INTEGER) AS year,
       CAST(date_diff('day', CAST(timezone('UTC', l.start) AS DATE), CAST(timezone('UTC', l.stop) AS DATE))
            AS INTEGER) AS duration
FROM @campaign_listings@ l
LEFT JOIN @product_features@ f ON l.sku = f.sku
