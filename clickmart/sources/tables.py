"""Declared schemas of the warehouse tables and their loaders.

Tables are read with the declared schema, so columns bind by name, extra
columns are dropped and Parquet pushdown and pruning apply to every later
filter and projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickmart.operators.common import distinct_rows
from clickmart.session import table_path

USER_VISIT_ACTION = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("offset_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_BLACKLIST = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("blocked_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

AD_CLICK_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

SCHEMAS = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_log": AD_CLICK_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "ad_click_reviews": AD_CLICK_REVIEWS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` bound to its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def distinct_actions(actions: DataFrame, *columns: str) -> DataFrame:
    """Project ``columns`` of the action log and keep one row per action_id.

    Re-delivered rows repeat an action_id and are exact copies, so a plain
    distinct over the projected columns keeps one row per action.  Projecting
    first keeps the shuffle narrow.  Filters on the raw rows (dates, cities)
    belong before this step, where they reach the scan.
    """
    cols = ["action_id", *[c for c in columns if c != "action_id"]]
    return distinct_rows(actions.select(*cols), "action_id")


def load_actions(spark: SparkSession, root: str, *columns: str, where=None) -> DataFrame:
    """The action log with repeated deliveries removed, ``columns`` only.

    ``where``, a function of the raw table, filters rows before the dedup.
    """
    raw = read_table(spark, root, "user_visit_action")
    if where is not None:
        raw = where(raw)
    return distinct_actions(raw, *(columns or USER_VISIT_ACTION.fieldNames()))
