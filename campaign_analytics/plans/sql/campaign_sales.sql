-- Per campaign: distinct lines, SKUs and products sold, and the sale period seen.
SELECT d.campaign_id, count(DISTINCT f.line_item_id) AS lines, count(DISTINCT d.sku) AS skus,
       count(DISTINCT d.product_id) AS products, min(f.sold_ts) AS first_sold, max(f.sold_ts) AS last_sold
FROM line_item_facts f JOIN campaign_product_dim d ON f.campaign_product_id = d.campaign_product_id
GROUP BY d.campaign_id
