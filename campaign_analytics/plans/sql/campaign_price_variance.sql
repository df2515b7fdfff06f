-- Per campaign: products with a mean list price and the population variance of those means.
SELECT campaign_id, count(msrp) AS products, var_pop(msrp) AS price_variance
FROM (
    SELECT campaign_id, product_id, CASE WHEN product_id IS NOT NULL THEN avg(CAST(retail_price AS DOUBLE)) END AS msrp
    FROM @listing_features@ lf GROUP BY campaign_id, product_id
) p
GROUP BY campaign_id
