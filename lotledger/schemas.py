"""Declared schemas of every table the library reads or writes.

Reading with a declared schema keeps jobs independent of file-footer
inference and fails loudly when a producer changes a column type.
"""

from pyspark.sql import types as T

# The ten listing columns a crawl emits for each card, in their canonical order.
LISTING_COLUMNS = [
    "id", "name", "price", "pc_type", "model_year", "km", "fuel", "area", "url", "crawled_at",
]

# Attributes kept per listing id in the listings table.
LISTING_ATTRS = ["name", "model_year", "km", "fuel", "area", "url"]

# Columns that must agree between two rows of one id inside one snapshot.
LISTING_VERSION_COLS = ["name", "price", "model_year", "km", "fuel", "area", "url"]

CRAWLED_CARS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("crawl_ts", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("pc_type", T.StringType()),
    T.StructField("model_year", T.StringType()),
    T.StructField("km", T.IntegerType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("model_year", T.StringType()),
    T.StructField("km", T.IntegerType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("url", T.StringType()),
])

PLANS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pc_type", T.StringType()),
    T.StructField("monthly_cost", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
])

STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("crawled_at", T.DateType()),
    T.StructField("is_sold", T.BooleanType()),
    T.StructField("sold_at", T.DateType()),
])

BRANCH_REGIONS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("region_rank", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("branch", T.StringType()),
])

# Plan-level rows of one snapshot, as the merge consumes them.
STAGED = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("pc_type", T.StringType()),
    T.StructField("monthly_cost", T.IntegerType()),
    T.StructField("model_year", T.StringType()),
    T.StructField("km", T.IntegerType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("url", T.StringType()),
])
