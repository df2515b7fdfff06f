-- Campaign features with NULLs filled by the column mean over all campaigns.
SELECT campaign_id,
       coalesce(CAST(year AS DOUBLE), avg(CAST(year AS DOUBLE)) OVER ()) AS year,
       coalesce(CAST(duration AS DOUBLE), avg(CAST(duration AS DOUBLE)) OVER ()) AS duration,
       coalesce(CAST(product_count AS DOUBLE), avg(CAST(product_count AS DOUBLE)) OVER ()) AS product_count,
       coalesce(CAST(inventory_available AS DOUBLE), avg(CAST(inventory_available AS DOUBLE)) OVER ())
           AS inventory_available,
       coalesce(avg_units_per_product, avg(avg_units_per_product) OVER ()) AS avg_units_per_product,
       coalesce(median_msrp, avg(median_msrp) OVER ()) AS median_msrp,
       coalesce(avg_msrp, avg(avg_msrp) OVER ()) AS avg_msrp,
       coalesce(product_variance, avg(product_variance) OVER ()) AS product_variance,
       coalesce(share_seen_before, avg(share_seen_before) OVER ()) AS share_seen_before,
       coalesce(avg_discount, avg(avg_discount) OVER ()) AS avg_discount,
       coalesce(median_discount, avg(median_discount) OVER ()) AS median_discount
FROM @campaign_features@ cf
