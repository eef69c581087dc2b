"""Warehouse loading and audit jobs: typed action table, dimensions, audits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.idlists import id_list
from clickmart.functions.timeparts import parse_utc
from clickmart.operators import audits
from clickmart.operators.common import estimated_bytes
from clickmart.sources.sinks import replace_table
from clickmart.sources.tables import load_actions, read_table

ID_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
# Bytes of the raw log that one task removes copies from and writes.
WRITE_BYTES = 16 * 1024 * 1024


def typed_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the action log into typed rows and rows whose date or time do not parse.

    Typed rows have a ``date`` date, a UTC ``action_time`` timestamp, -1 for
    missing click ids and ``array<bigint>`` id lists.  Rejects keep the raw
    row.
    """
    date = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    ts = parse_utc("action_time")
    flagged = actions.withColumn("_date", date).withColumn("_ts", ts)
    ok = F.col("_date").isNotNull() & F.col("_ts").isNotNull()
    typed = flagged.where(ok).select(
        "action_id", F.col("_date").alias("date"), "user_id", "session_id", "page_id",
        F.col("_ts").alias("action_time"), "search_keyword",
        F.coalesce("click_category_id", F.lit(-1).cast("bigint")).alias("click_category_id"),
        F.coalesce("click_product_id", F.lit(-1).cast("bigint")).alias("click_product_id"),
        *[id_list(c).alias(c) for c in ID_LISTS], "city_id")
    rejects = flagged.where(~ok).drop("_date", "_ts")
    return typed, rejects


def ingest_user_actions(spark: SparkSession, root: str, table: str = "user_visit_action_typed") -> DataFrame:
    """Load the raw action log into a typed, de-duplicated table partitioned by log day.

    Rows whose date or time do not parse go to a table beside it, ``{table}_rejects``.  The others are
    shuffled once, in ranges of day and action id.  This brings copies together, and
    each day gets a few large files; a heavy day is split across tasks.
    """
    raw = read_table(spark, root, "user_visit_action")
    parts = max(math.ceil(estimated_bytes(raw) / WRITE_BYTES), spark.sparkContext.defaultParallelism)
    typed, _ = typed_actions(raw.repartitionByRange(parts, "date", "action_id").distinct())
    _, rejects = typed_actions(load_actions(spark, root))  # only the rejects are shuffled
    replace_table(rejects, f"{table}_rejects")
    return replace_table(typed, table, ["date"]).select("action_id", "date", "user_id", "session_id", "page_id", "action_time",
                                     "search_keyword", "click_category_id", "click_product_id", *ID_LISTS,
                                     "city_id")


def replace_dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish user, product and city tables to the warehouse, replacing earlier versions.

    Rows are written as given.  The result lists each table with the number
    of rows read back from it.
    """
    counts = []
    for name in ("user_info", "product_info", "city_info"):
        counts.append((name, replace_table(read_table(spark, root, name), name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def orphan_action_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids that actions reference but the dimension tables lack."""
    actions = load_actions(spark, root, "user_id", "city_id", "click_product_id")
    return audits.orphan_action_audit(actions, read_table(spark, root, "user_info"),
                                      read_table(spark, root, "city_info"), read_table(spark, root, "product_info"))


def duplicate_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one profile row."""
    return audits.duplicate_user_profiles(read_table(spark, root, "user_info"))


def actions_by_kind_daily(spark: SparkSession, root: str) -> DataFrame:
    """Actions per log day and kind."""
    cols = ("date", "search_keyword", "click_category_id", "order_category_ids", "pay_category_ids")
    return audits.actions_by_kind_daily(load_actions(spark, root, *cols))


def top_search_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Most frequent normalised search keywords."""
    return audits.top_search_keywords(load_actions(spark, root, "search_keyword"), n)


def approx_distinct_sessions_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions and users per page.

    Repeated deliveries don't change how many there are, so they stay in."""
    return audits.approx_distinct_sessions_per_page(read_table(spark, root, "user_visit_action"))


def approx_session_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session length."""
    return audits.approx_session_length_percentiles(load_actions(spark, root, "session_id"))


# Reference SQL (DuckDB) over views named after the tables.
def _id_array(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE list_filter(list_transform(string_split({col}, ','), "
            f"lambda t: TRY_CAST(trim(t) AS BIGINT)), lambda v: v IS NOT NULL) END AS {col}")


INGEST_USER_ACTIONS_SQL = f"""
SELECT action_id, CAST(date AS DATE) AS date, user_id, session_id, page_id,
       CAST(action_time AS TIMESTAMP) AS action_time, search_keyword,
       coalesce(click_category_id, -1) AS click_category_id, coalesce(click_product_id, -1) AS click_product_id,
       {_id_array("order_category_ids")}, {_id_array("order_product_ids")},
       {_id_array("pay_category_ids")}, {_id_array("pay_product_ids")}, city_id
FROM (SELECT DISTINCT * FROM user_visit_action)
WHERE TRY_CAST(date AS DATE) IS NOT NULL AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL"""

REPLACE_DIMENSION_TABLES_SQL = """
SELECT 'user_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_info
UNION ALL SELECT 'product_info', CAST(count(*) AS BIGINT) FROM product_info
UNION ALL SELECT 'city_info', CAST(count(*) AS BIGINT) FROM city_info"""
