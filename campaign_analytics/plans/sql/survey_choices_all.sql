-- Cleaned, numbered choices of every survey, merged and numbered within each survey.
SELECT survey_id, value, question_id, field_id, sku,
       CAST(row_number() OVER (PARTITION BY survey_id, question_id ORDER BY field_id NULLS LAST, value) - 1
            AS INTEGER) AS nth_alt
FROM (
    SELECT id AS survey_id, name AS value, question_id, min(option_id) AS field_id,
           arg_min(sku, struct_pack(f := option_id, s := sku)) FILTER (WHERE sku IS NOT NULL) AS sku
    FROM survey_options
    WHERE name IS NOT NULL AND question_id IS NOT NULL
    GROUP BY id, name, question_id
) m
WHERE NOT coalesce(contains(lower(sku), 'surprise'), false)
  AND NOT coalesce(lower(value) = 'choose for me', false)
