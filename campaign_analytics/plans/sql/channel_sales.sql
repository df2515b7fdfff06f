-- Distinct sold (campaign product, channel) pairs joined to their product record, campaign and channel.
SELECT p.campaign_product_id, p.sales_channel_id, ch.subchannel, d.campaign_type, d.campaign_id, d.campaign_title,
       d.total_stock, d.product_id, d.sku, d.msrp, d.sale_price, d.update_date, c.name, c.type, c.start, c.stop
FROM (SELECT DISTINCT campaign_product_id, sales_channel_id FROM line_item_facts) p
JOIN campaign_product_dim d ON p.campaign_product_id = d.campaign_product_id
JOIN campaigns c ON d.campaign_id = c.id
JOIN sales_channels ch ON p.sales_channel_id = ch.sales_channel_id
