-- Joined listings with a SKU and known widened period, created by start - 30 days and not deleted before then.
SELECT DISTINCT campaign_id, variant_id, sku, start, stop, created_ts, is_deleted, modified_ts
FROM (
    SELECT cv.campaign_id, cv.variant_id, v.sku,
           least(c.start, c.start_premium) AS start, greatest(c.stop, c.stop_premium) AS stop,
           cv.created_ts, cv.is_deleted, cv.modified_ts
    FROM campaign_variants cv
    JOIN campaigns c ON cv.campaign_id = c.id
    JOIN variants v ON cv.variant_id = v.id
    WHERE v.sku IS NOT NULL
) l
WHERE start IS NOT NULL AND stop IS NOT NULL
  AND coalesce(epoch_us(created_ts) <= epoch_us(start) - 30 * 86400000000, false)
  AND NOT coalesce(is_deleted = 1 AND epoch_us(modified_ts) < epoch_us(start) - 30 * 86400000000, false)
