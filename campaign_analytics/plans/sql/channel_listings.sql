-- Channel listings: where a (campaign_id, sku) sold through several known subchannels, rows whose
-- subchannel differs from the campaign type as stored are dropped; unknown comparisons keep.
SELECT * EXCLUDE (known) FROM (
    SELECT *, count(subchannel) OVER (PARTITION BY campaign_id, sku) AS known FROM @_channel_listing_candidates@ c
) k
WHERE NOT (known > 1 AND coalesce(subchannel <> campaign_type, false))
