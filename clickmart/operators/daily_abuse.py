"""User-days that look like ad-click abuse, learned from staff reviews.

Every (day, user) with clicks gets a few counts that describe how the clicks
are spread over ads and time.  A logistic regression learns from reviewed days
before a given one, so that later days judge it fairly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.timeparts import utc_minute_start
from clickmart.session import checkpoint_root
from clickmart.sources.feed import with_day

FEATURES = ["clicks", "top_ad", "ads", "cities", "top_minute", "top_ad_share"]


def user_day_features(clicks: DataFrame) -> DataFrame:
    """One row of behaviour features per day and clicking user, from one pass over the clicks."""
    minutes = (with_day(clicks).groupBy("day", "user_id", "ad_id", "city_name", utc_minute_start("event_time").alias("minute"))
               .agg(F.count(F.lit(1)).alias("n")))
    per_ad = minutes.groupBy("day", "user_id", "ad_id").agg(F.sum("n").alias("n"), F.max("n").alias("top_minute"), F.collect_set("city_name").alias("cities"))
    days = per_ad.groupBy("day", "user_id").agg(
        F.sum("n").alias("_n"), F.max("n").alias("_top"), F.count(F.lit(1)).alias("_ads"), F.max("top_minute").alias("_minute"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cities")))).alias("_cities"))
    return days.select("day", "user_id", F.log1p("_n").alias("clicks"), F.log1p("_top").alias("top_ad"), F.log1p("_ads").alias("ads"),
                       F.log1p("_cities").alias("cities"), F.log1p("_minute").alias("top_minute"), (F.col("_top") / F.col("_n")).alias("top_ad_share"))


def abuse_scores(clicks: DataFrame, reviews: DataFrame, split_day: str = "2026-03-21", cut: float = 0.5) -> DataFrame:
    """(day, user_id, score) of the user-days whose score is at least ``cut``.

    Only reviews of days before ``split_day`` are learned from; user-days whose
    reviews disagree teach nothing.  Abuse is rare among reviewed days, so both
    verdicts weigh the same in total.  Without reviews of both kinds nothing is
    listed.
    """
    checkpoint_root(clicks.sparkSession)
    days = user_day_features(clicks).checkpoint()  # read by every fitting step
    verdicts = (reviews.where(F.col("verdict").isin("abuse", "clean") & (F.col("day") < F.lit(split_day).cast("date"))).groupBy("day", "user_id")
                .agg(F.min(F.col("verdict") == "abuse").alias("least"), F.max(F.col("verdict") == "abuse").alias("most"))
                .where("least = most").select("day", "user_id", F.col("most").cast("double").alias("label")))
    known = days.join(verdicts, ["day", "user_id"])
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return days.select("day", "user_id", F.lit(0.0).alias("score")).where("false")
    weight = F.when(F.col("label") == 1.0, F.lit(sizes[0.0] / sizes[1.0])).otherwise(1.0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.001, maxIter=100)])
    scored = model.fit(known.withColumn("weight", weight)).transform(days)
    return scored.select("day", "user_id", vector_to_array("probability")[1].alias("score")).where(F.col("score") >= cut)
