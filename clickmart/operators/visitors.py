"""How visitors behave over time: searches that lead somewhere, and users who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.kinds import action_kind
from clickmart.functions.text import folded_keyword
from clickmart.operators import sequences as seq
from clickmart.operators.sessions import with_ts


def search_click_through(actions: DataFrame, **slicing) -> DataFrame:
    """Per keyword, its searches and how many were followed by a click before the next search.

    Of a session only searches and clicks matter: a search led to a click
    exactly if the next of these actions is one.  Keywords are folded after
    counting, so each distinct spelling is folded once.
    """
    events = (with_ts(actions).withColumn("kind", action_kind()).where(F.col("kind").isin("search", "click"))
              .select("action_id", "session_id", "ts", "kind", F.when(F.col("kind") == "search", F.col("search_keyword")).alias("raw")))
    following = seq.neighbours(events, "session_id", ["ts", "action_id"], "kind", previous=False, prefix="next", **slicing)
    counts = (following.where("kind = 'search'").groupBy("raw")
              .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("next1") == "click").alias("clicked")))
    return (counts.select(folded_keyword("raw").alias("keyword"), "searches", "clicked").where(F.length("keyword") > 0)
            .groupBy("keyword").agg(F.sum("searches").alias("searches"), F.sum("clicked").alias("clicked"))
            .withColumn("click_rate", F.col("clicked") / F.col("searches")))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many were active each number of days later."""
    days = (actions.select("user_id", F.try_to_date("date", "yyyy-MM-dd").alias("day")).where("day IS NOT NULL")
            .groupBy("user_id").agg(F.collect_set("day").alias("days")))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (active.groupBy("first_day", F.date_diff("day", "first_day").alias("day_no")).agg(F.count(F.lit(1)).alias("users")))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).withColumn("retention", F.col("users") / F.col("cohort_users"))


# Reference SQL (DuckDB) over views named after the tables.
USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM user_visit_action WHERE TRY_CAST(date AS DATE) IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
c AS (SELECT first_day, count(*) AS cohort_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS retention
FROM a JOIN f USING (user_id) JOIN c USING (first_day) GROUP BY first_day, day_no"""
