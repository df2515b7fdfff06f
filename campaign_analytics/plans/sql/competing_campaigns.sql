-- Pairs of campaigns whose periods overlap and that offered the same SKUs.
WITH offers AS (SELECT DISTINCT campaign_id, sku, start, stop FROM @campaign_listings@ l)
SELECT a.campaign_id, b.campaign_id AS other_campaign_id, count(*) AS shared_skus,
       greatest(a.start, b.start) AS overlap_start, least(a.stop, b.stop) AS overlap_stop
FROM offers a JOIN offers b ON a.sku = b.sku AND a.campaign_id < b.campaign_id
WHERE greatest(a.start, b.start) < least(a.stop, b.stop)
GROUP BY ALL
