-- SKUs with more than one distinct feature row on the run date.
SELECT sku, count(*) AS rows FROM @product_features@ f GROUP BY sku HAVING count(*) > 1
