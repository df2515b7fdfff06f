-- Stock left per listing at the end of every day of its campaign's period.
WITH units AS (SELECT campaign_id, sku, sold_ts::DATE AS day, units FROM @_listing_units@ u),
listings AS (
    SELECT d.campaign_id, d.sku, max(d.total_stock) AS stock,
           least(any_value(c.start), any_value(c.start_premium))::DATE AS first_day, greatest(any_value(c.stop), any_value(c.stop_premium))::DATE AS last_day
    FROM campaign_product_dim d JOIN campaigns c ON c.id = d.campaign_id
    GROUP BY d.campaign_id, d.sku HAVING max(d.total_stock) IS NOT NULL
),
days AS (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM listings WHERE first_day <= last_day)
SELECT l.campaign_id, l.sku, l.day, coalesce(sum(u.units) FILTER (u.day = l.day), 0)::BIGINT AS units_sold,
       (l.stock - coalesce(sum(u.units), 0))::BIGINT AS stock_left
FROM days l LEFT JOIN units u ON u.campaign_id = l.campaign_id AND u.sku IS NOT DISTINCT FROM l.sku AND u.day <= l.day
GROUP BY l.campaign_id, l.sku, l.day, l.stock
