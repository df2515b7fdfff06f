-- Index of each product category in the listing features: frequency descending, then value by code point.
SELECT value, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, value) - 1 AS INTEGER) AS index
FROM (
    SELECT product_category_value AS value, count(*) AS frequency
    FROM @listing_features@ lf WHERE product_category_value IS NOT NULL GROUP BY 1
) f
