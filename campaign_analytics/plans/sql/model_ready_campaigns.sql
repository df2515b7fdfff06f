-- Normalized campaign features plus the index of the campaign type by campaign frequency, then name.
WITH types AS (
    SELECT DISTINCT campaign_id, type FROM @campaign_listings@ l
), codes AS (
    SELECT value, CAST(row_number() OVER (ORDER BY frequency DESC, value) - 1 AS INTEGER) AS type_index
    FROM (SELECT type AS value, count(*) AS frequency FROM types WHERE type IS NOT NULL GROUP BY type) f
)
SELECT n.*, codes.type_index
FROM @normalized_campaign_features@ n
LEFT JOIN types ON n.campaign_id = types.campaign_id
LEFT JOIN codes ON types.type = codes.value
