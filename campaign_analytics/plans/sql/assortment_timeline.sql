-- Distinct SKUs available per campaign for each lead day 0..30 before its widened start.
WITH l AS (
    SELECT cv.campaign_id, v.sku, least(c.start, c.start_premium) AS start,
           greatest(c.stop, c.stop_premium) AS stop, cv.created_ts, cv.is_deleted, cv.modified_ts
    FROM campaign_variants cv
    JOIN campaigns c ON cv.campaign_id = c.id
    JOIN variants v ON cv.variant_id = v.id
    WHERE v.sku IS NOT NULL
), dated AS (
    SELECT * FROM l WHERE start IS NOT NULL AND stop IS NOT NULL
), days AS (
    SELECT CAST(range AS INTEGER) AS d FROM range(0, 31)
)
SELECT campaign_id, d AS days_before_start,
       count(DISTINCT sku) FILTER (
           WHERE coalesce(epoch_us(created_ts) <= epoch_us(start) - d * 86400000000, false)
             AND NOT coalesce(is_deleted = 1 AND epoch_us(modified_ts) < epoch_us(start) - d * 86400000000, false)
       ) AS available_skus
FROM dated CROSS JOIN days
GROUP BY campaign_id, d
