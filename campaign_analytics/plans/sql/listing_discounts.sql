-- Cleaned listings with the discount off list price as a fraction, rounded half up to 2 places.
-- The quotient is brought to 12 exact decimals before rounding, since DuckDB divides decimals as doubles.
SELECT l.*,
       CAST(round(CASE WHEN retail_price <> 0
                       THEN CAST((retail_price - sale_price) / retail_price AS DECIMAL(28, 12)) END, 2)
            AS DOUBLE) AS percent_discount
FROM @campaign_listings@ l
