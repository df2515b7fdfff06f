-- Distinct widened joined listings (NULL SKUs included) that the cleaning drops, with the first failing rule.
SELECT * FROM (
    SELECT campaign_id, name, type, start, stop, sku, product_id, retail_price, sale_price,
           available_units, is_deleted, modified_ts,
           CASE
               WHEN sku IS NULL THEN 'null_sku'
               WHEN coalesce(is_deleted = 1 AND modified_ts < start, false) THEN 'deleted_before_start'
               WHEN NOT coalesce(type IN ('EDIT', 'SHOP', 'SEASON', 'BOOST'), false) THEN 'campaign_type'
               WHEN name IS NULL
                    OR regexp_matches(name, '[Tt][Ee][Ss][Tt]|[Pp][Ll][Aa][Cc][Ee][Hh][Oo][Ll][Dd][Ee][Rr]')
                    THEN 'test_name'
               WHEN start IS NULL OR stop IS NULL THEN 'no_period'
           END AS reason
    FROM (
        SELECT * REPLACE (least(start, start_premium) AS start, greatest(stop, stop_premium) AS stop)
        FROM (
            SELECT DISTINCT cv.campaign_id, c.name, c.type, c.start, c.start_premium, c.stop, c.stop_premium,
                   v.sku, v.product_id, v.retail_price, cv.sale_price,
                   cv.stock_total - cv.stock_out AS available_units, cv.is_deleted, cv.modified_ts
            FROM campaign_variants cv
            JOIN campaigns c ON cv.campaign_id = c.id
            JOIN variants v ON cv.variant_id = v.id
        ) d
    ) w
) r
WHERE reason IS NOT NULL
