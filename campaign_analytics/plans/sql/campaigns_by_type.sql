-- Distinct cleaned campaigns per type.
SELECT type, count(*) AS count FROM (SELECT DISTINCT type, campaign_id FROM @campaign_listings@ l) t GROUP BY type
