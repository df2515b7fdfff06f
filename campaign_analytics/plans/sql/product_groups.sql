-- Smallest variant id that links of equal product or equal trimmed, lower-cased SKU reach.
WITH RECURSIVE named AS (
    SELECT id, product_id, nullif(lower(trim(sku, ' ')), '') AS sku FROM variants
), links AS (
    SELECT a.id AS a, b.id AS b FROM named a JOIN named b ON a.product_id = b.product_id
    UNION SELECT a.id, b.id FROM named a JOIN named b ON a.sku = b.sku
), reached AS (
    SELECT id, id AS other FROM variants
    UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT id AS variant_id, min(other) AS group_id FROM reached GROUP BY id
