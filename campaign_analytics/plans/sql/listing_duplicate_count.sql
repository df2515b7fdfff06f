-- Distinct extract rows with the number of raw joined rows sharing their (campaign_id, sku).
SELECT DISTINCT * FROM (
    SELECT cv.campaign_id, c.name, c.type, c.start, c.start_premium, c.stop, c.stop_premium,
           v.sku, v.product_id, v.retail_price, cv.sale_price,
           cv.stock_total - cv.stock_out AS available_units, cv.is_deleted, cv.modified_ts,
           count(*) OVER (PARTITION BY cv.campaign_id, v.sku) AS row_dup_count
    FROM campaign_variants cv
    JOIN campaigns c ON cv.campaign_id = c.id
    JOIN variants v ON cv.variant_id = v.id
    WHERE v.sku IS NOT NULL
) j
