-- The first survey's choices with regional duplicates merged: smallest option id, SKU of the
-- smallest option id among rows that have a SKU.
SELECT value, question_id, min(field_id) AS field_id,
       arg_min(sku, struct_pack(f := field_id, s := sku)) FILTER (WHERE sku IS NOT NULL) AS sku
FROM (
    SELECT question_id, option_id AS field_id, name AS value, sku
    FROM survey_options
    WHERE id = (SELECT min(id) FROM survey_options)
) o
WHERE value IS NOT NULL AND question_id IS NOT NULL
GROUP BY value, question_id
