-- Cleaned listings once per subchannel their campaign sold through, matched on the campaign only.
SELECT DISTINCT l.*, r.subchannel
FROM @campaign_listings@ l
LEFT JOIN (SELECT DISTINCT campaign_id, subchannel FROM member_revenue) r ON l.campaign_id = r.campaign_id
