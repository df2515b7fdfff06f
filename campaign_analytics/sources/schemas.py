"""Declared schemas of the source tables.

Readers compare the declared columns with those of the files, so a renamed column
fails at once instead of reading as NULL. Product snapshots may hold any number of
embedding columns; all that the files have are read.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

EMBEDDING_WIDTH = 8

SCHEMAS = {
    "campaigns": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("start_premium", T.TimestampType()),
        T.StructField("stop", T.TimestampType()),
        T.StructField("stop_premium", T.TimestampType()),
    ]),
    "variants": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("retail_price", MONEY),
    ]),
    "campaign_variants": T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("variant_id", T.LongType()),
        T.StructField("sale_price", MONEY),
        T.StructField("stock_total", T.LongType()),
        T.StructField("stock_out", T.LongType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("modified_ts", T.TimestampType()),
    ]),
    "product_snapshots": T.StructType(
        [
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("sku", T.StringType()),
            T.StructField("product_category_value", T.StringType()),
            T.StructField("product_subcategory1_value", T.StringType()),
            T.StructField("product_brand_value", T.StringType()),
        ]
        + [
            T.StructField(f"product_doc2vec_index_{i}_value", T.DoubleType())
            for i in range(EMBEDDING_WIDTH)
        ]
        + [T.StructField("product_doc2vec_index_0_label", T.StringType())]
    ),
    "survey_options": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("option_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
    ]),
    "sales_channels": T.StructType([
        T.StructField("sales_channel_id", T.LongType()),
        T.StructField("subchannel", T.StringType()),
    ]),
    "campaign_product_dim": T.StructType([
        T.StructField("campaign_product_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("campaign_title", T.StringType()),
        T.StructField("total_stock", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("msrp", MONEY),
        T.StructField("sale_price", MONEY),
        T.StructField("update_date", T.TimestampType()),
    ]),
    "line_item_facts": T.StructType([
        T.StructField("line_item_id", T.LongType()),
        T.StructField("campaign_product_id", T.LongType()),
        T.StructField("sales_channel_id", T.LongType()),
        T.StructField("sold_ts", T.TimestampType()),
    ]),
    "member_revenue": T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("subchannel", T.StringType()),
        T.StructField("order_season", T.StringType()),
    ]),
}
