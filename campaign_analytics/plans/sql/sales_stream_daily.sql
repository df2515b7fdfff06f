-- Distinct lines per campaign product and UTC day window.
SELECT campaign_product_id, window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(DISTINCT line_item_id) AS lines
FROM (
    SELECT campaign_product_id, line_item_id,
           make_timestamp(epoch_us(sold_ts) // 86400000000 * 86400000000) AS window_start
    FROM line_item_facts
) f
GROUP BY campaign_product_id, window_start
