-- Rows the subchannel rule checks: channel sales lower-cased, stock maximum, repeats removed, period widened.
SELECT DISTINCT lower(ch.subchannel) AS subchannel, d.campaign_type, d.campaign_id, d.campaign_title,
       max(d.total_stock) OVER (PARTITION BY d.campaign_id, d.sku) AS total_stock,
       d.product_id, d.sku, d.msrp, d.sale_price, d.update_date, c.name, c.type,
       least(c.start, c.start_premium) AS start, greatest(c.stop, c.stop_premium) AS stop
FROM (SELECT DISTINCT campaign_product_id, sales_channel_id FROM line_item_facts) p
JOIN campaign_product_dim d ON p.campaign_product_id = d.campaign_product_id
JOIN campaigns c ON d.campaign_id = c.id
JOIN sales_channels ch ON p.sales_channel_id = ch.sales_channel_id
