"""Data-quality audits, activity breakdowns, keywords and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.kinds import action_kind, is_product_click
from clickmart.functions.text import folded_keyword


def orphan_action_audit(actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Referenced ids missing from the user, city or product tables, with action counts.

    Each action emits its (dimension, id) references in one pass; they are
    counted per id before one anti-join against the known ids, so the join
    compares one row per referenced id rather than one per action.
    """
    def ref(name: str, col) -> Column:
        return F.struct(F.lit(name).alias("dimension"), col.cast("bigint").alias("missing_id"))

    refs = (actions.select(F.explode(F.array(
        ref("user", F.col("user_id")),
        ref("city", F.col("city_id")),
        F.when(is_product_click(), ref("product", F.col("click_product_id"))))).alias("r"))
        .where(F.col("r").isNotNull()).select("r.*"))
    counted = refs.groupBy("dimension", "missing_id").agg(F.count(F.lit(1)).alias("actions"))
    known = (users.select(F.lit("user").alias("dimension"), F.col("user_id").alias("missing_id"))
             .unionByName(cities.select(F.lit("city").alias("dimension"), F.col("city_id").alias("missing_id")))
             .unionByName(products.select(F.lit("product").alias("dimension"),
                                          F.col("product_id").alias("missing_id")))
             .distinct())
    return counted.join(known, ["dimension", "missing_id"], "left_anti").select("dimension", "missing_id", "actions")


def duplicate_user_profiles(users: DataFrame) -> DataFrame:
    """Users with several profile rows, and how many distinct versions they have."""
    version = F.struct(*[F.col(c) for c in users.columns])
    return (users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"))
            .where(F.col("rows") > 1))


def actions_by_kind_daily(actions: DataFrame) -> DataFrame:
    """Actions per log day and kind (click, order, pay, search, none)."""
    return actions.groupBy("date", action_kind().alias("kind")).agg(F.count(F.lit(1)).alias("actions"))


def top_search_keywords(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords after folding case, width and white space.

    Raw keywords are counted first, so the Python normaliser sees each
    distinct raw text once rather than every search.
    """
    raw = (actions.where(F.col("search_keyword").isNotNull())
           .groupBy("search_keyword").agg(F.count(F.lit(1)).alias("n")))
    folded = (raw.select(folded_keyword("search_keyword").alias("keyword"), "n")
              .where(F.length("keyword") > 0)
              .groupBy("keyword").agg(F.sum("n").alias("searches")))
    top = folded.orderBy(F.desc("searches"), F.asc("keyword")).limit(n)
    w = Window.orderBy(F.desc("searches"), F.asc("keyword"))
    return top.coalesce(1).withColumn("rank", F.row_number().over(w))


def approx_distinct_sessions_per_page(actions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sessions and users per page from mergeable HLL sketches."""
    return actions.groupBy("page_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("sessions_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_est"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_session_length_percentiles(actions: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of actions per session (rank error about 1/accuracy)."""
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    qs = list(quantiles)
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("actions"))
    return (est.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"), F.col("p.actions").cast("double").alias("actions")))


# Reference SQL (DuckDB) over views named after the tables.
ORPHAN_ACTION_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_visit_action)
SELECT 'user' AS dimension, user_id AS missing_id, CAST(count(*) AS BIGINT) AS actions FROM a
WHERE user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'city', city_id, CAST(count(*) AS BIGINT) FROM a
WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info) GROUP BY 2
UNION ALL
SELECT 'product', click_product_id, CAST(count(*) AS BIGINT) FROM a
WHERE click_product_id IS NOT NULL AND click_product_id > -1
  AND click_product_id NOT IN (SELECT product_id FROM product_info) GROUP BY 2"""

DUPLICATE_USER_PROFILES_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM user_info v WHERE v.user_id = u.user_id)) AS BIGINT)
         AS versions
FROM user_info u GROUP BY user_id HAVING count(*) > 1"""

ACTIONS_BY_KIND_DAILY_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_visit_action)
SELECT date, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                  WHEN order_category_ids IS NOT NULL THEN 'order'
                  WHEN pay_category_ids IS NOT NULL THEN 'pay'
                  WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END AS kind,
       CAST(count(*) AS BIGINT) AS actions
FROM a GROUP BY 1, 2"""
