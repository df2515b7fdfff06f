-- (campaign_id, sku) pairs whose listing stock and product-record stock disagree, NULL-safe.
WITH listing AS (
    SELECT cv.campaign_id, v.sku, max(cv.stock_total) AS listing_stock
    FROM campaign_variants cv JOIN variants v ON cv.variant_id = v.id
    WHERE v.sku IS NOT NULL AND NOT coalesce(cv.is_deleted = 1, false)
    GROUP BY cv.campaign_id, v.sku
), record AS (
    SELECT campaign_id, sku, max(total_stock) AS record_stock
    FROM campaign_product_dim WHERE sku IS NOT NULL
    GROUP BY campaign_id, sku
)
SELECT l.campaign_id, l.sku, listing_stock, record_stock, record_stock - listing_stock AS difference
FROM listing l JOIN record r ON l.campaign_id = r.campaign_id AND l.sku = r.sku
WHERE listing_stock IS DISTINCT FROM record_stock
