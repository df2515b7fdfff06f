-- Cleaned listings: the extract with the widened period, then the deletion, type, name and period rules.
-- Name matching is ASCII case-insensitive, as in the library's regular expression.
SELECT campaign_id, name, type, start, stop, sku, product_id, retail_price, sale_price,
       available_units, is_deleted, modified_ts
FROM (
    SELECT * REPLACE (least(start, start_premium) AS start, greatest(stop, stop_premium) AS stop)
    FROM @listing_extract@ e
) w
WHERE NOT coalesce(is_deleted = 1 AND modified_ts < start, false)
  AND coalesce(type IN ('EDIT', 'SHOP', 'SEASON', 'BOOST'), false)
  AND name IS NOT NULL
  AND NOT regexp_matches(name, '[Tt][Ee][Ss][Tt]|[Pp][Ll][Aa][Cc][Ee][Hh][Oo][Ll][Dd][Ee][Rr]')
  AND start IS NOT NULL AND stop IS NOT NULL
