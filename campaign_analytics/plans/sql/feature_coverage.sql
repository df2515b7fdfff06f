-- Per campaign: distinct listed SKUs, how many have features on the run date, and the share.
SELECT campaign_id, count(*) AS listings, count(has) AS with_features, count(has) / count(*) AS share
FROM (
    SELECT DISTINCT l.campaign_id, l.sku, f.sku IS NOT NULL OR NULL AS has
    FROM (SELECT DISTINCT campaign_id, sku FROM @campaign_listings@ l0) l
    LEFT JOIN (SELECT DISTINCT sku FROM @product_features@ f0) f ON l.sku = f.sku
) c
GROUP BY campaign_id
