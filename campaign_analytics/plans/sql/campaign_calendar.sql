-- Distinct cleaned campaigns with name and effective start.
SELECT DISTINCT campaign_id, name, start FROM @campaign_listings@ l ORDER BY start
