-- One row per campaign of the listing features: listings rolled up to products first, then to the campaign.
WITH lf AS (
    SELECT *,
           CAST(round(CASE WHEN retail_price <> 0
                           THEN CAST((retail_price - sale_price) / retail_price AS DECIMAL(28, 12)) END, 2)
                AS DOUBLE) AS discount
    FROM @listing_features@ x
), first_start AS (
    SELECT product_id, min(start) AS first_start FROM lf WHERE product_id IS NOT NULL GROUP BY product_id
), camp AS (
    SELECT campaign_id, max(year) AS year, max(duration) AS duration, max(start) AS start,
           sum(available_units) AS inventory_available
    FROM lf GROUP BY campaign_id
), prod AS (
    SELECT campaign_id, product_id, sum(available_units) AS units, avg(CAST(retail_price AS DOUBLE)) AS msrp,
           avg(discount) AS discount,
           avg(product_doc2vec_index_0_value) AS e0, avg(product_doc2vec_index_1_value) AS e1,
           avg(product_doc2vec_index_2_value) AS e2, avg(product_doc2vec_index_3_value) AS e3,
           avg(product_doc2vec_index_4_value) AS e4, avg(product_doc2vec_index_5_value) AS e5,
           avg(product_doc2vec_index_6_value) AS e6, avg(product_doc2vec_index_7_value) AS e7
    FROM lf WHERE product_id IS NOT NULL
    GROUP BY campaign_id, product_id
), agg AS (
    SELECT p.campaign_id, count(*) AS product_count, avg(units) AS avg_units_per_product,
           median(msrp) AS median_msrp, avg(msrp) AS avg_msrp,
           var_pop(e0) AS v0, var_pop(e1) AS v1, var_pop(e2) AS v2, var_pop(e3) AS v3,
           var_pop(e4) AS v4, var_pop(e5) AS v5, var_pop(e6) AS v6, var_pop(e7) AS v7,
           avg(CASE WHEN fs.first_start < c.start THEN 1.0 ELSE 0.0 END) AS share_seen_before,
           avg(discount) AS avg_discount, median(discount) AS median_discount
    FROM prod p
    JOIN camp c ON p.campaign_id = c.campaign_id
    LEFT JOIN first_start fs ON p.product_id = fs.product_id
    GROUP BY p.campaign_id
)
SELECT c.campaign_id, CAST(c.year AS INTEGER) AS year, CAST(c.duration AS INTEGER) AS duration,
       coalesce(a.product_count, 0) AS product_count, CAST(c.inventory_available AS BIGINT) AS inventory_available,
       CAST(a.avg_units_per_product AS DOUBLE) AS avg_units_per_product,
       a.median_msrp, a.avg_msrp,
       CASE WHEN v0 IS NULL AND v1 IS NULL AND v2 IS NULL AND v3 IS NULL AND v4 IS NULL AND v5 IS NULL
                 AND v6 IS NULL AND v7 IS NULL THEN NULL
            ELSE coalesce(v0, 0) + coalesce(v1, 0) + coalesce(v2, 0) + coalesce(v3, 0) + coalesce(v4, 0)
                 + coalesce(v5, 0) + coalesce(v6, 0) + coalesce(v7, 0)
       END AS product_variance,
       a.share_seen_before, a.avg_discount, a.median_discount
FROM camp c LEFT JOIN agg a ON c.campaign_id = a.campaign_id
