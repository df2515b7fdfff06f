-- Joined listing rows with a missing, zero or above-list price; first issue only.
SELECT * FROM (
    SELECT cv.campaign_id, cv.variant_id, v.sku, v.retail_price, cv.sale_price,
           CASE
               WHEN v.retail_price IS NULL THEN 'no_retail_price'
               WHEN v.retail_price = 0 THEN 'zero_retail_price'
               WHEN cv.sale_price IS NULL THEN 'no_sale_price'
               WHEN cv.sale_price > v.retail_price THEN 'above_retail'
           END AS issue
    FROM campaign_variants cv
    JOIN campaigns c ON cv.campaign_id = c.id
    JOIN variants v ON cv.variant_id = v.id
) p
WHERE issue IS NOT NULL
