-- First time at which a listing's running total of units reaches its largest recorded stock.
WITH running AS (
    SELECT *, sum(units) OVER (PARTITION BY campaign_id, sku ORDER BY sold_ts) AS so_far
    FROM @_listing_units@ u
),
stocks AS (SELECT campaign_id, sku, max(total_stock) AS stock FROM campaign_product_dim GROUP BY campaign_id, sku)
SELECT s.campaign_id, s.sku, s.stock, min(r.sold_ts) AS sold_out_at
FROM stocks s JOIN running r ON r.campaign_id = s.campaign_id AND r.sku IS NOT DISTINCT FROM s.sku
WHERE s.stock > 0 AND r.so_far >= s.stock
GROUP BY s.campaign_id, s.sku, s.stock
