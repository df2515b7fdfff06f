-- SKU normal forms (blanks trimmed, upper-cased) held by two or more variants, with their spellings.
SELECT upper(regexp_replace(sku, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS sku_normal,
       count(*) AS variant_count, list_sort(list(DISTINCT sku)) AS spellings
FROM variants
WHERE sku IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
