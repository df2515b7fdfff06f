-- Units sold per listing (campaign and SKU of the product records) and instant; copies of lines count once.
SELECT d.campaign_id, d.sku, f.sold_ts, sum(coalesce(i.units, 0)) AS units
FROM (SELECT DISTINCT line_item_id, campaign_product_id, sold_ts FROM line_item_facts) f
JOIN campaign_product_dim d USING (campaign_product_id)
LEFT JOIN (SELECT DISTINCT * FROM invoice_line_items) i USING (line_item_id)
GROUP BY d.campaign_id, d.sku, f.sold_ts
