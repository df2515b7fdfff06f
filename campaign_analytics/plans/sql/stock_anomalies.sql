-- Listing rows with missing, negative or oversold stock; first issue only.
SELECT * FROM (
    SELECT campaign_id, variant_id, stock_total, stock_out, stock_total - stock_out AS available_units,
           CASE
               WHEN stock_total IS NULL OR stock_out IS NULL THEN 'no_stock'
               WHEN stock_total < 0 OR stock_out < 0 THEN 'negative_stock'
               WHEN stock_out > stock_total THEN 'oversold'
           END AS issue
    FROM campaign_variants
) s
WHERE issue IS NOT NULL
