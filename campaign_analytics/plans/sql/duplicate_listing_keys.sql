-- (campaign_id, sku) pairs occurring more than once in the listing extract.
SELECT campaign_id, sku, count(*) AS count FROM @listing_extract@ e GROUP BY campaign_id, sku HAVING count(*) > 1
