-- Mean-imputed campaign features, each column z-scored with the sample deviation; constant columns give 0.
SELECT campaign_id,
       CASE WHEN year IS NULL THEN NULL
            WHEN count(year) OVER () < 2 OR coalesce(stddev_samp(year) OVER (), 0) = 0 THEN 0.0
            ELSE (year - avg(year) OVER ()) / stddev_samp(year) OVER () END AS year,
       CASE WHEN duration IS NULL THEN NULL
            WHEN count(duration) OVER () < 2 OR coalesce(stddev_samp(duration) OVER (), 0) = 0 THEN 0.0
            ELSE (duration - avg(duration) OVER ()) / stddev_samp(duration) OVER () END AS duration,
       CASE WHEN product_count IS NULL THEN NULL
            WHEN count(product_count) OVER () < 2 OR coalesce(stddev_samp(product_count) OVER (), 0) = 0 THEN 0.0
            ELSE (product_count - avg(product_count) OVER ()) / stddev_samp(product_count) OVER () END AS product_count,
       CASE WHEN inventory_available IS NULL THEN NULL
            WHEN count(inventory_available) OVER () < 2 OR coalesce(stddev_samp(inventory_available) OVER (), 0) = 0 THEN 0.0
            ELSE (inventory_available - avg(inventory_available) OVER ()) / stddev_samp(inventory_available) OVER () END AS inventory_available,
       CASE WHEN avg_units_per_product IS NULL THEN NULL
            WHEN count(avg_units_per_product) OVER () < 2 OR coalesce(stddev_samp(avg_units_per_product) OVER (), 0) = 0 THEN 0.0
            ELSE (avg_units_per_product - avg(avg_units_per_product) OVER ()) / stddev_samp(avg_units_per_product) OVER () END AS avg_units_per_product,
       CASE WHEN median_msrp IS NULL THEN NULL
            WHEN count(median_msrp) OVER () < 2 OR coalesce(stddev_samp(median_msrp) OVER (), 0) = 0 THEN 0.0
            ELSE (median_msrp - avg(median_msrp) OVER ()) / stddev_samp(median_msrp) OVER () END AS median_msrp,
       CASE WHEN avg_msrp IS NULL THEN NULL
            WHEN count(avg_msrp) OVER () < 2 OR coalesce(stddev_samp(avg_msrp) OVER (), 0) = 0 THEN 0.0
            ELSE (avg_msrp - avg(avg_msrp) OVER ()) / stddev_samp(avg_msrp) OVER () END AS avg_msrp,
       CASE WHEN product_variance IS NULL THEN NULL
            WHEN count(product_variance) OVER () < 2 OR coalesce(stddev_samp(product_variance) OVER (), 0) = 0 THEN 0.0
            ELSE (product_variance - avg(product_variance) OVER ()) / stddev_samp(product_variance) OVER () END AS product_variance,
       CASE WHEN share_seen_before IS NULL THEN NULL
            WHEN count(share_seen_before) OVER () < 2 OR coalesce(stddev_samp(share_seen_before) OVER (), 0) = 0 THEN 0.0
            ELSE (share_seen_before - avg(share_seen_before) OVER ()) / stddev_samp(share_seen_before) OVER () END AS share_seen_before,
       CASE WHEN avg_discount IS NULL THEN NULL
            WHEN count(avg_discount) OVER () < 2 OR coalesce(stddev_samp(avg_discount) OVER (), 0) = 0 THEN 0.0
            ELSE (avg_discount - avg(avg_discount) OVER ()) / stddev_samp(avg_discount) OVER () END AS avg_discount,
       CASE WHEN median_discount IS NULL THEN NULL
            WHEN count(median_discount) OVER () < 2 OR coalesce(stddev_samp(median_discount) OVER (), 0) = 0 THEN 0.0
            ELSE (median_discount - avg(median_discount) OVER ()) / stddev_samp(median_discount) OVER () END AS median_discount
FROM @imputed_campaign_features@ i
