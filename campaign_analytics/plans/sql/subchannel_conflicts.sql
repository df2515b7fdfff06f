-- The rows the channel listings' subchannel rule drops.
SELECT * EXCLUDE (known) FROM (
    SELECT *, count(subchannel) OVER (PARTITION BY campaign_id, sku) AS known FROM @_channel_listing_candidates@ c
) k
WHERE known > 1 AND coalesce(subchannel <> campaign_type, false)
