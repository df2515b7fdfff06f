-- Distinct lines and first and last sale time per campaign product.
SELECT campaign_product_id, count(DISTINCT line_item_id) AS lines, min(sold_ts) AS first_sold,
       max(sold_ts) AS last_sold
FROM line_item_facts GROUP BY campaign_product_id
