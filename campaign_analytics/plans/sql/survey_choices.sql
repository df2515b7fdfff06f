-- The first survey's merged choices without placeholders, numbered within each question.
SELECT value, question_id, field_id, sku,
       CAST(row_number() OVER (PARTITION BY question_id ORDER BY field_id NULLS LAST, value) - 1 AS INTEGER) AS nth_alt
FROM @regional_option_merge@ m
WHERE NOT coalesce(contains(lower(sku), 'surprise'), false)
  AND NOT coalesce(lower(value) = 'choose for me', false)
ORDER BY question_id NULLS LAST, field_id NULLS LAST
