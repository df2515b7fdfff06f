-- Every extract row whose (campaign_id, sku) repeats, with the repeat count.
SELECT campaign_id, sku, count(*) OVER (PARTITION BY campaign_id, sku) AS count, name, type, start, start_premium,
       stop, stop_premium, product_id, retail_price, sale_price, available_units, is_deleted, modified_ts
FROM @listing_extract@ e
QUALIFY count(*) OVER (PARTITION BY campaign_id, sku) > 1
ORDER BY campaign_id, sku
