-- Distinct lines and latest sale time per campaign product, as the stream's final state.
SELECT campaign_product_id, count(DISTINCT line_item_id) AS lines, max(sold_ts) AS last_sold
FROM line_item_facts GROUP BY campaign_product_id
