-- NULL counts of every cleaned listing column, as one row.
SELECT count(*) - count(campaign_id) AS campaign_id, count(*) - count(name) AS name, count(*) - count(type) AS type,
       count(*) - count(start) AS start, count(*) - count(stop) AS stop, count(*) - count(sku) AS sku,
       count(*) - count(product_id) AS product_id, count(*) - count(retail_price) AS retail_price,
       count(*) - count(sale_price) AS sale_price, count(*) - count(available_units) AS available_units,
       count(*) - count(is_deleted) AS is_deleted, count(*) - count(modified_ts) AS modified_ts
FROM @campaign_listings@ l
