-- Deduplicated features of the run date, time zone 'utc' and version '20200801'.
SELECT DISTINCT sku, product_category_value, product_subcategory1_value,
       COLUMNS('^product_doc2vec_index_.*_value$')
FROM product_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots WHERE snapshot_date < current_date)
  AND timezone = 'utc' AND version = '20200801'
