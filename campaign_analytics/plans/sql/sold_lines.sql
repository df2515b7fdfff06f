-- Distinct sold lines with a known campaign product and a known, non-NULL channel.
SELECT DISTINCT f.line_item_id, f.campaign_product_id, f.sales_channel_id, f.sold_ts
FROM line_item_facts f
WHERE f.campaign_product_id IN (SELECT campaign_product_id FROM campaign_product_dim)
  AND f.sales_channel_id IN (SELECT sales_channel_id FROM sales_channels)
