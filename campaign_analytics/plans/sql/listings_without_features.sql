-- Distinct cleaned (campaign, SKU, product) whose SKU has no feature row on the run date.
SELECT DISTINCT campaign_id, sku, product_id FROM @campaign_listings@ l
WHERE sku NOT IN (SELECT sku FROM @product_features@ f)
