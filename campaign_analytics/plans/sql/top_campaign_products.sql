-- Campaign products ranked by distinct lines; rank 1 + products with strictly more lines; ties kept.
SELECT * FROM (
    SELECT p.campaign_product_id, d.campaign_id, d.sku, p.lines,
           CAST(rank() OVER (ORDER BY p.lines DESC) AS INTEGER) AS rank
    FROM (SELECT campaign_product_id, count(DISTINCT line_item_id) AS lines
          FROM line_item_facts GROUP BY campaign_product_id) p
    LEFT JOIN campaign_product_dim d ON p.campaign_product_id = d.campaign_product_id
) r
WHERE rank <= 10
