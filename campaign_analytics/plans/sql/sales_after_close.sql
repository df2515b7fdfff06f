-- Distinct lines sold strictly after their campaign's effective stop, with whole hours late.
SELECT f.line_item_id, f.campaign_product_id, d.campaign_id, f.sold_ts, greatest(c.stop, c.stop_premium) AS stop,
       (epoch_us(f.sold_ts) - epoch_us(greatest(c.stop, c.stop_premium))) // 3600000000 AS hours_late
FROM (SELECT DISTINCT * FROM line_item_facts) f
JOIN campaign_product_dim d ON f.campaign_product_id = d.campaign_product_id
JOIN campaigns c ON d.campaign_id = c.id
WHERE f.sold_ts > greatest(c.stop, c.stop_premium)
