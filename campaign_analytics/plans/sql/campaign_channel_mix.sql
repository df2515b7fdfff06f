-- Per campaign and trimmed lower-cased subchannel: distinct sold lines and their share of the campaign.
WITH l AS (
    SELECT DISTINCT f.line_item_id, d.campaign_id, lower(trim(ch.subchannel)) AS subchannel_lc
    FROM line_item_facts f
    JOIN campaign_product_dim d ON f.campaign_product_id = d.campaign_product_id
    LEFT JOIN sales_channels ch ON f.sales_channel_id = ch.sales_channel_id
)
SELECT campaign_id, subchannel_lc, count(DISTINCT line_item_id) AS lines,
       count(DISTINCT line_item_id) / sum(count(DISTINCT line_item_id)) OVER (PARTITION BY campaign_id) AS share
FROM l GROUP BY campaign_id, subchannel_lc
