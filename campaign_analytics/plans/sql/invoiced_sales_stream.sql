-- Lines found in both tables, copies counted once, as the stream's final state.
SELECT line_item_id, f.campaign_product_id, f.sales_channel_id, f.sold_ts, i.units, i.unit_price,
       (i.units * i.unit_price)::DECIMAL(38, 2) AS amount
FROM (SELECT DISTINCT * FROM line_item_facts) f
JOIN (SELECT DISTINCT * FROM invoice_line_items) i USING (line_item_id)
