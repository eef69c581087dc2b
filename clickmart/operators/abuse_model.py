"""Scoring users as click abusers from their click behaviour.

Features are per-user aggregates of the click feed (volume, spread over days,
ads and cities, concentration on one ad, bursts per day and ad, night-time
share).  Labels come from the existing blacklist.  A logistic regression is
trained with Spark ML on a hash-chosen share of users and every user is
scored; held-out users measure how well the score ranks abusers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.timeparts import utc_hour_of_day
from clickmart.session import checkpoint_root
from clickmart.sources.feed import with_day

FEATURES = ["clicks", "active_days", "distinct_ads", "distinct_cities", "max_day_ad_clicks", "clicks_per_day",
            "top_ad_share", "night_share"]


def user_click_features(clicks: DataFrame) -> DataFrame:
    """One row of behaviour features per clicking user.

    Two passes over the clicks: one per user (volume, cities, night share)
    and one per (user, day, ad), from which the day, ad and burst features
    are derived without touching the clicks again.
    """
    base = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("city_name").alias("distinct_cities"),
        F.avg((utc_hour_of_day("event_time") < 6).cast("double")).alias("night_share"))
    day_ad = with_day(clicks).groupBy("user_id", "day", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    spread = day_ad.groupBy("user_id").agg(
        F.max("n").alias("max_day_ad_clicks"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("ad_id").alias("distinct_ads"))
    top_ad = (day_ad.groupBy("user_id", "ad_id").agg(F.sum("n").alias("n"))
              .groupBy("user_id").agg(F.max("n").alias("_top")))
    return (base.join(spread, "user_id").join(top_ad, "user_id")
            .select("user_id", "clicks", "active_days", "distinct_ads", "distinct_cities", "max_day_ad_clicks",
                    (F.col("clicks") / F.col("active_days")).alias("clicks_per_day"),
                    (F.col("_top") / F.col("clicks")).alias("top_ad_share"), "night_share"))


def holdout(user_id: str = "user_id", percent: int = 20):
    """A stable per-user test flag: about ``percent`` of users by id hash."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(100)) < percent


def score_abusers(clicks: DataFrame, blacklist: DataFrame, test_percent: int = 20) -> DataFrame:
    """Train on labelled behaviour and score every clicking user.

    Returns the features plus ``label`` (on the blacklist), ``split``
    (train or test) and ``score``, the modelled probability of abuse.
    """
    labels = blacklist.select("user_id").distinct().withColumn("label", F.lit(1.0))
    data = (user_click_features(clicks).join(labels, "user_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumn("split", F.when(holdout("user_id", test_percent), "test").otherwise("train")))
    # One row per user, read by every fitting step: written once, not recomputed from the clicks.
    checkpoint_root(clicks.sparkSession)
    data = data.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           weightCol="weight"),
    ])
    positives = data.where("split = 'train'").agg(F.avg("label")).first()[0] or 0.0
    # Weight the rare positive class up so both classes count equally.
    pos_weight = (1.0 - positives) / positives if positives > 0 else 1.0
    weighted = data.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))
    model = pipeline.fit(weighted.where("split = 'train'"))
    scored = model.transform(weighted)
    return scored.select("user_id", *FEATURES, "label", "split",
                         vector_to_array("probability")[1].alias("score"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the score on held-out users."""
    test = scored.where("split = 'test'").select(F.col("score").alias("rawPrediction"), "label")
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(test)
