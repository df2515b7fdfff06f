-- Per (campaign_id, sku) of the product records: distinct lines sold against the largest stock.
WITH g AS (
    SELECT d.campaign_id, d.sku, max(d.total_stock) AS stock, count(DISTINCT f.line_item_id) AS lines
    FROM campaign_product_dim d
    LEFT JOIN line_item_facts f ON f.campaign_product_id = d.campaign_product_id
    GROUP BY d.campaign_id, d.sku
)
SELECT campaign_id, sku, stock, lines, CASE WHEN stock <> 0 THEN lines / stock END AS rate FROM g
