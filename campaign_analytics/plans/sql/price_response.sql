-- Slope of log units over log price within each SKU, per category of the run date's features.
WITH sold AS (
    SELECT d.campaign_id, d.sku, sum(i.units) AS units, sum(i.units * i.unit_price) AS amount
    FROM (SELECT DISTINCT line_item_id, campaign_product_id FROM line_item_facts) f
    JOIN campaign_product_dim d USING (campaign_product_id)
    JOIN (SELECT DISTINCT * FROM invoice_line_items) i USING (line_item_id)
    WHERE d.sku IS NOT NULL AND i.units IS NOT NULL AND i.unit_price IS NOT NULL
    GROUP BY d.campaign_id, d.sku
    HAVING sum(i.units) > 0 AND sum(i.units * i.unit_price) > 0
), logs AS (
    SELECT sku, ln(CAST(amount * 100 AS DOUBLE) / CAST(units AS DOUBLE)) AS x, ln(CAST(units AS DOUBLE)) AS y FROM sold
), centred AS (
    SELECT sku, CASE WHEN min(x) OVER sku_rows < max(x) OVER sku_rows THEN x - avg(x) OVER sku_rows END AS dx, y - avg(y) OVER sku_rows AS dy
    FROM logs WINDOW sku_rows AS (PARTITION BY sku)
)
SELECT f.product_category_value, count(DISTINCT c.sku) AS skus, count(*) AS observations, sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred c
LEFT JOIN (SELECT DISTINCT sku, product_category_value FROM @product_features@ p) f ON f.sku = c.sku
GROUP BY f.product_category_value
