-- Per campaign: SKUs with product records, stock offered (largest record stock per SKU, summed),
-- distinct lines sold and their ratio.
WITH g AS (
    SELECT d.campaign_id, d.sku, max(d.total_stock) AS stock, count(DISTINCT f.line_item_id) AS lines
    FROM campaign_product_dim d
    LEFT JOIN line_item_facts f ON f.campaign_product_id = d.campaign_product_id
    GROUP BY d.campaign_id, d.sku
)
SELECT campaign_id, count(*) AS skus, sum(stock) AS stock, sum(lines) AS lines,
       CASE WHEN sum(stock) <> 0 THEN sum(lines) / sum(stock) END AS rate
FROM g GROUP BY campaign_id
