-- Per cleaned (campaign, product): campaigns listing the product with a strictly earlier start,
-- and UTC calendar days since the latest of them; written as correlated subqueries.
WITH p AS (
    SELECT DISTINCT campaign_id, product_id, start FROM @campaign_listings@ l WHERE product_id IS NOT NULL
)
SELECT campaign_id, product_id, start,
       (SELECT count(*) FROM p q WHERE q.product_id = p.product_id AND q.start < p.start) AS earlier_campaigns,
       CAST(date_diff('day',
                      CAST(timezone('UTC', (SELECT max(q.start) FROM p q
                                            WHERE q.product_id = p.product_id AND q.start < p.start)) AS DATE),
                      CAST(timezone('UTC', p.start) AS DATE)) AS INTEGER) AS days_since_last
FROM p
