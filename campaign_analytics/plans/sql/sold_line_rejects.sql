-- Distinct sold lines failing validation, with the first reason and the number of copies loaded.
SELECT * FROM (
    SELECT line_item_id, campaign_product_id, sales_channel_id, sold_ts,
           CASE WHEN campaign_product_id NOT IN (SELECT campaign_product_id FROM campaign_product_dim)
                    THEN 'unknown_product'
                WHEN sales_channel_id IS NULL THEN 'null_channel'
                WHEN sales_channel_id NOT IN (SELECT sales_channel_id FROM sales_channels) THEN 'unknown_channel'
           END AS reason,
           count(*) AS copies
    FROM line_item_facts
    GROUP BY line_item_id, campaign_product_id, sales_channel_id, sold_ts
) r
WHERE reason IS NOT NULL
