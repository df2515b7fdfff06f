-- Per SKU with one feature row on each of the two newest dates: category change and embedding distance.
WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS k
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots) d
), f AS (
    SELECT DISTINCT snapshot_date, sku, product_category_value, product_subcategory1_value, COLUMNS('^product_doc2vec_index_.*_value$')
    FROM product_snapshots
    WHERE timezone = 'utc' AND version = '20200801'
), single AS (
    SELECT * FROM f QUALIFY count(*) OVER (PARTITION BY snapshot_date, sku) = 1
), o AS (
    SELECT * FROM single WHERE snapshot_date = (SELECT snapshot_date FROM dates WHERE k = 2)
), n AS (
    SELECT * FROM single WHERE snapshot_date = (SELECT snapshot_date FROM dates WHERE k = 1)
)
SELECT n.sku,
       o.product_category_value IS DISTINCT FROM n.product_category_value AS category_changed,
       CASE WHEN list_bool_or([isnan(x) OR x IS NULL FOR x IN list_concat(
                 [o.product_doc2vec_index_0_value, o.product_doc2vec_index_1_value, o.product_doc2vec_index_2_value,
                  o.product_doc2vec_index_3_value, o.product_doc2vec_index_4_value, o.product_doc2vec_index_5_value,
                  o.product_doc2vec_index_6_value, o.product_doc2vec_index_7_value],
                 [n.product_doc2vec_index_0_value, n.product_doc2vec_index_1_value, n.product_doc2vec_index_2_value,
                  n.product_doc2vec_index_3_value, n.product_doc2vec_index_4_value, n.product_doc2vec_index_5_value,
                  n.product_doc2vec_index_6_value, n.product_doc2vec_index_7_value])])
            THEN NULL
            ELSE sqrt(power(o.product_doc2vec_index_0_value - n.product_doc2vec_index_0_value, 2)
                    + power(o.product_doc2vec_index_1_value - n.product_doc2vec_index_1_value, 2)
                    + power(o.product_doc2vec_index_2_value - n.product_doc2vec_index_2_value, 2)
                    + power(o.product_doc2vec_index_3_value - n.product_doc2vec_index_3_value, 2)
                    + power(o.product_doc2vec_index_4_value - n.product_doc2vec_index_4_value, 2)
                    + power(o.product_doc2vec_index_5_value - n.product_doc2vec_index_5_value, 2)
                    + power(o.product_doc2vec_index_6_value - n.product_doc2vec_index_6_value, 2)
                    + power(o.product_doc2vec_index_7_value - n.product_doc2vec_index_7_value, 2))
       END AS distance
FROM o JOIN n ON o.sku = n.sku
