-- Sell-through per discount band. A campaign product record's discount off MSRP is rounded half up
-- to 2 places (NULL for a missing price or a zero MSRP) and banded by whole percent, 10 wide, by the
-- lower bound; each (campaign_id, sku, band) offers its largest stock and sells its distinct lines.
WITH d AS (
    SELECT campaign_product_id, campaign_id, sku, total_stock,
           CAST(floor(round(CASE WHEN msrp <> 0
                                 THEN CAST((msrp - sale_price) / msrp AS DECIMAL(28, 12)) END, 2) * 100 / 10) * 10
                AS INTEGER) AS discount_band
    FROM campaign_product_dim
), g AS (
    SELECT d.campaign_id, d.sku, d.discount_band, max(d.total_stock) AS stock,
           count(DISTINCT f.line_item_id) AS lines
    FROM d
    LEFT JOIN line_item_facts f ON f.campaign_product_id = d.campaign_product_id
    GROUP BY d.campaign_id, d.sku, d.discount_band
)
SELECT discount_band, count(*) AS groups, sum(stock) AS stock, sum(lines) AS lines,
       CASE WHEN sum(stock) <> 0 THEN sum(lines) / sum(stock) END AS rate
FROM g
GROUP BY discount_band
