-- Merged choices that stand for no real product, with the first reason.
SELECT * FROM (
    SELECT m.*,
           CASE WHEN coalesce(contains(lower(sku), 'surprise'), false) THEN 'surprise_sku'
                WHEN coalesce(lower(value) = 'choose for me', false) THEN 'choose_for_me' END AS reason
    FROM @regional_option_merge@ m
) p
WHERE reason IS NOT NULL
