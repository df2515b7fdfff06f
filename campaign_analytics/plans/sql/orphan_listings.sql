-- Listing rows whose campaign or variant is unknown, with which lookup failed.
SELECT cv.*, c.id IS NULL AS missing_campaign, v.id IS NULL AS missing_variant
FROM campaign_variants cv
LEFT JOIN campaigns c ON cv.campaign_id = c.id
LEFT JOIN variants v ON cv.variant_id = v.id
WHERE c.id IS NULL OR v.id IS NULL
