-- Distinct lines per campaign and UTC sale date.
SELECT d.campaign_id, CAST(timezone('UTC', f.sold_ts) AS DATE) AS sale_date, count(DISTINCT f.line_item_id) AS lines
FROM line_item_facts f JOIN campaign_product_dim d ON f.campaign_product_id = d.campaign_product_id
GROUP BY 1, 2
