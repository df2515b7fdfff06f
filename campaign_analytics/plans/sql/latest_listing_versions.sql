-- Per (campaign_id, variant_id): the newest row by modification time, ties broken by the other columns, NULL lowest.
SELECT campaign_id, variant_id, sale_price, stock_total, stock_out, is_deleted, created_ts, modified_ts
FROM campaign_variants
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, variant_id
    ORDER BY modified_ts DESC NULLS LAST, sale_price DESC NULLS LAST, stock_total DESC NULLS LAST,
             stock_out DESC NULLS LAST, is_deleted DESC NULLS LAST, created_ts DESC NULLS LAST
) = 1
