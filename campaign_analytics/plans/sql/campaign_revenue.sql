SELECT d.campaign_id, count(*) AS lines,
       count(*) - count(i.units * i.unit_price) AS unpriced_lines,
       sum(CASE WHEN i.unit_price IS NOT NULL THEN i.units END)::BIGINT AS units,
       sum(i.units * i.unit_price)::DECIMAL(38, 2) AS revenue
FROM (SELECT DISTINCT line_item_id, campaign_product_id FROM line_item_facts) f
JOIN campaign_product_dim d USING (campaign_product_id)
LEFT JOIN (SELECT DISTINCT * FROM invoice_line_items) i USING (line_item_id)
GROUP BY d.campaign_id
