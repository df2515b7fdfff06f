-- Listing feature rows per campaign type.
SELECT type, count(*) AS count FROM @listing_features@ lf GROUP BY type
