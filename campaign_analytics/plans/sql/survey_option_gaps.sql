-- Per survey and question: options, NULL names, NULL SKUs and names used more than once.
SELECT id, question_id, sum(n) AS options, coalesce(sum(n) FILTER (WHERE name IS NULL), 0) AS null_names,
       sum(null_skus) AS null_skus, count(*) FILTER (WHERE name IS NOT NULL AND n > 1) AS repeated_names
FROM (
    SELECT id, question_id, name, count(*) AS n, count(*) - count(sku) AS null_skus
    FROM survey_options GROUP BY id, question_id, name
) g
GROUP BY id, question_id
