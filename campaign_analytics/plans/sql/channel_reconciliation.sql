-- Per revenue subchannel and outcome: distinct (campaign_id, sku) pairs.
WITH listings AS (SELECT * FROM @campaign_listings@ l),
triples AS (SELECT DISTINCT campaign_id, sku, subchannel FROM member_revenue),
types AS (SELECT DISTINCT campaign_id, type FROM listings),
listed AS (SELECT DISTINCT campaign_id, sku FROM listings),
outcomes AS (
    SELECT t.subchannel, t.campaign_id, t.sku,
           CASE WHEN ty.campaign_id IS NULL THEN 'unknown_campaign'
                WHEN li.campaign_id IS NULL THEN 'unlisted_sku'
                WHEN NOT coalesce(lower(t.subchannel) = lower(ty.type), false) THEN 'type_mismatch'
                ELSE 'match' END AS outcome
    FROM triples t
    LEFT JOIN types ty ON t.campaign_id = ty.campaign_id
    LEFT JOIN listed li ON t.campaign_id = li.campaign_id AND t.sku = li.sku
)
SELECT subchannel, outcome, count(*) AS pairs
FROM (SELECT DISTINCT subchannel, outcome, campaign_id, sku FROM outcomes) d
GROUP BY subchannel, outcome
