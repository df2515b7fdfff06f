-- Units per listing; those that sold out are scaled by the pace of the campaign's listings that never did.
WITH units AS (SELECT * FROM @_listing_units@ u),
ended AS (SELECT * FROM @sold_out_times@ e),
listings AS (
    SELECT g.campaign_id, g.sku, e.sold_out_at, coalesce(sum(u.units), 0) AS units,
           sum(u.units) FILTER (u.sold_ts <= e.sold_out_at) AS units_by_then
    FROM (SELECT DISTINCT campaign_id, sku FROM campaign_product_dim) g
    LEFT JOIN ended e ON e.campaign_id = g.campaign_id AND e.sku IS NOT DISTINCT FROM g.sku
    LEFT JOIN units u ON u.campaign_id = g.campaign_id AND u.sku IS NOT DISTINCT FROM g.sku
    GROUP BY g.campaign_id, g.sku, e.sold_out_at
),
others AS (
    SELECT u.* FROM units u JOIN listings l ON l.campaign_id = u.campaign_id AND l.sku IS NOT DISTINCT FROM u.sku
    WHERE l.sold_out_at IS NULL
),
paces AS (
    SELECT l.campaign_id, l.sku, sum(o.units) AS all_units, sum(o.units) FILTER (o.sold_ts <= l.sold_out_at) AS by_then
    FROM listings l JOIN others o ON o.campaign_id = l.campaign_id
    WHERE l.sold_out_at IS NOT NULL GROUP BY l.campaign_id, l.sku
)
SELECT l.campaign_id, l.sku, l.units::BIGINT AS units,
       CASE WHEN l.sold_out_at IS NULL THEN l.units
            WHEN p.all_units > 0 AND p.by_then > 0 THEN greatest(l.units_by_then / (p.by_then / p.all_units), l.units) END::DOUBLE AS demand
FROM listings l LEFT JOIN paces p ON p.campaign_id = l.campaign_id AND p.sku IS NOT DISTINCT FROM l.sku
