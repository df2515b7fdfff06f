-- Per campaign and category: distinct products and distinct SKUs in the listing features.
SELECT campaign_id, product_category_value, count(DISTINCT product_id) AS products, count(DISTINCT sku) AS listings
FROM @listing_features@ lf
GROUP BY campaign_id, product_category_value
