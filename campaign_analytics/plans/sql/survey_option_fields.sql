-- The first survey's options, renamed, sorted by question then option, NULLs last.
SELECT question_id, option_id AS field_id, name AS value, sku
FROM survey_options
WHERE id = (SELECT min(id) FROM survey_options)
ORDER BY question_id NULLS LAST, field_id NULLS LAST
