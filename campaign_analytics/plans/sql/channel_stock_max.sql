-- Sold campaign products, subchannel lower-cased, stock raised to the (campaign_id, sku) maximum.
SELECT DISTINCT lower(subchannel) AS subchannel, campaign_type, campaign_id, campaign_title,
       max(total_stock) OVER (PARTITION BY campaign_id, sku) AS total_stock,
       product_id, sku, msrp, sale_price, update_date, name, type, start, stop
FROM @channel_sales@ s
