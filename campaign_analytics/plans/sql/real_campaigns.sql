-- Campaigns of an allowed type, without a test, placeholder or retired name, with a known widened period.
SELECT id, name, type, start, stop FROM (
    SELECT id, name, type, least(start, start_premium) AS start, greatest(stop, stop_premium) AS stop
    FROM campaigns
) c
WHERE coalesce(type IN ('EDIT', 'SHOP', 'SEASON', 'BOOST'), false)
  AND name IS NOT NULL
  AND NOT regexp_matches(name, '[Tt][Ee][Ss][Tt]|[Pp][Ll][Aa][Cc][Ee][Hh][Oo][Ll][Dd][Ee][Rr]')
  AND NOT regexp_matches(name, '(^|[^A-Za-z0-9_])[Oo][Ll][Dd]([^A-Za-z0-9_]|$)')
  AND start IS NOT NULL AND stop IS NOT NULL
