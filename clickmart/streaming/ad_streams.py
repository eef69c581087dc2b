"""Streaming ad jobs: ingest, running counts, rankings, trends and deduplication.

Running counts are Structured Streaming aggregations: Spark's state store
holds them, each micro-batch emits the keys it changed (update mode), and a
``foreachBatch`` writer appends those rows to a keyed table.  Their version is
the batch id, so a replayed batch changes nothing.
The feed is a folder of Parquet files or any stream with the feed's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.formatting import pairs_json
from clickmart.functions.timeparts import utc_day
from clickmart.operators import ads
from clickmart.sources import sinks
from clickmart.sources.feed import click_validity, open_feed, parse_ad_clicks, trimmed_fields, typed_click_columns, with_day
from clickmart.streaming.runner import AVAILABLE_NOW, start_file_sink, start_foreach_batch


def _clicks(spark: SparkSession, feed: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    return parse_ad_clicks(open_feed(spark, feed, max_files_per_trigger), need_area=True)[0]


def ingest_clicks(spark: SparkSession, feed: str | DataFrame, out: str, checkpoint: str, trigger: str | None = AVAILABLE_NOW,
                  max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Land valid clicks partitioned by day under ``out/clicks`` and rejects under ``out/rejects``.

    Two file-sink queries over the same feed, each with its own checkpoint:
    the sink log guarantees a record lands once, also across restarts.
    """
    log = open_feed(spark, feed, max_files_per_trigger)
    clicks, rejects = parse_ad_clicks(log, need_area=True)
    clicks = with_day(clicks).select("offset_id", "event_time", "day", "area", "city_name", "user_id", "ad_id")
    return [
        start_file_sink(clicks, f"{out}/clicks", f"{checkpoint}/clicks", trigger, partition_by=["day"]),
        start_file_sink(rejects, f"{out}/rejects", f"{checkpoint}/rejects", trigger),
    ]


def _publish_counts(counts: DataFrame, table: str, keys: list[str], checkpoint: str, trigger) -> StreamingQuery:
    """Append each batch's changed rows; day-keyed tables can be read by day."""
    partition_by = "day" if "day" in keys else None

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.upsert(batch, table, keys, batch_id + 1, partition_by)
        batch.unpersist()

    return start_foreach_batch(counts, handler, checkpoint, trigger, output_mode="update")


def ad_totals_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, trigger: str | None = "10 seconds",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """All-time clicks per ad, kept current in a keyed table."""
    return _publish_counts(ads.ad_totals(_clicks(spark, feed, max_files_per_trigger)), table, ["ad_id"],
                           checkpoint, trigger)


def user_ad_daily_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str,
                         trigger: str | None = "1 second", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running clicks per (day, user, ad); late clicks count in their own day."""
    counts = ads.user_ad_daily_counts(_clicks(spark, feed, max_files_per_trigger))
    return _publish_counts(counts, table, ["day", "user_id", "ad_id"], checkpoint, trigger)


def daily_geo_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, trigger: str | None = "10 seconds",
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running clicks per (day, area, city, ad); keys are never evicted."""
    counts = ads.daily_area_city_ad_counts(_clicks(spark, feed, max_files_per_trigger))
    return _publish_counts(counts, table, ["day", "area", "city_name", "ad_id"], checkpoint, trigger)


def watermarked_geo_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, delay: str = "2 hours",
                           trigger: str | None = "10 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily (area, city, ad) counts with bounded state and a lateness limit.

    A click that arrives more than ``delay`` after it happened isn't counted,
    also on a day that is still open.
    Day windows close once the watermark (newest click time minus ``delay``)
    passes their end; their state is dropped and later clicks for them are
    ignored.
    """
    clicks = parse_ad_clicks(open_feed(spark, feed, max_files_per_trigger), "arrival_time", need_area=True)[0]
    in_time = F.col("arrival_time") <= F.col("event_time") + F.expr(f"INTERVAL {delay}")
    clicks = clicks.where(F.coalesce(in_time, F.lit(True))).withWatermark("event_time", delay)
    counts = (clicks.groupBy(F.window("event_time", "1 day"), "area", "city_name", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(utc_day(F.col("window.start")).alias("day"), "area", "city_name", "ad_id", "click_count"))
    return _publish_counts(counts, table, ["day", "area", "city_name", "ad_id"], checkpoint, trigger)


def rerank(spark: SparkSession, changed: DataFrame, counts_table: str, schema, n: int = 3) -> DataFrame:
    """The ``n`` leading ads of every (day, area) in ``changed``, from the table's counts."""
    groups = changed.select("day", "area").distinct()
    days = [r[0] for r in groups.select(F.col("day").cast("string")).distinct().collect()]
    counts = sinks.read_keyed(spark, counts_table, schema, partitions=days).join(groups, ["day", "area"], "left_semi")
    counts = counts.groupBy("day", "area", "ad_id").agg(F.sum("click_count").alias("click_count"))
    return ads.top_ads_json(counts, ["day", "area"], n)


def daily_top3_stream(spark: SparkSession, feed: str | DataFrame, table: str, counts_table: str, checkpoint: str, n: int = 3,
                      trigger: str | None = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per (day, area), the ``n`` most clicked ads as JSON, re-ranked over merged counts.

    Each batch merges the changed (day, area, ad) counts into ``counts_table``
    and re-ranks only the (day, area) groups it touched.
    """
    clicks = with_day(_clicks(spark, feed, max_files_per_trigger))
    counts = clicks.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch.persist()
        sinks.upsert(batch, counts_table, ["day", "area", "ad_id"], version, "day")
        ranked = rerank(spark, batch, counts_table, batch.schema, n).persist()
        sinks.upsert(ranked, table, ["day", "area"], version, "day")
        ranked.unpersist()
        batch.unpersist()

    return start_foreach_batch(counts, handler, checkpoint, trigger, output_mode="update")


def batch_top2_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, n: int = 2,
                      trigger: str | None = "50 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per micro-batch alone, the ``n`` most clicked ads of each area.

    Clicks are counted per (day, area, ad) within the batch; an ad clicked on
    two days of one batch can appear twice.  Rows are stamped with the batch
    id and keyed by (batch id, area), so each batch writes only its own rows.
    """
    clicks = with_day(_clicks(spark, feed, max_files_per_trigger))

    def handler(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
        w = Window.partitionBy("area").orderBy(F.desc("click_count"), F.asc("ad_id"), F.asc("day"))
        top = counts.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
        pairs = F.sort_array(F.collect_list(F.struct("_pos", F.col("ad_id").alias("k"),
                                                     F.col("click_count").alias("n"))))
        rows = (top.groupBy("area").agg(pairs_json(pairs).alias("ads_json"))
                .select(F.lit(batch_id).cast("long").alias("batch_id"), "area", "ads_json")).persist()
        sinks.upsert(rows, table, ["batch_id", "area"], batch_id + 1)
        rows.unpersist()

    return start_foreach_batch(clicks, handler, checkpoint, trigger)


MINUTE_SCHEMA = T.StructType([T.StructField("ad_id", T.LongType()), T.StructField("minute", T.TimestampType()),
                              T.StructField("n", T.LongType())])


def publish_trend(spark: SparkSession, changed: DataFrame, table: str, minutes_table: str, version: int, minutes: int) -> None:
    """Store changed minute counts and publish the last hour of all, without idle ads."""
    newest = changed.select("minute").unionByName(
        sinks.read_keyed(spark, minutes_table, MINUTE_SCHEMA, before=version).select("minute")).agg(F.max("minute")).first()[0]
    if newest is None:
        return
    cutoff = F.lit(newest) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    sinks.upsert(changed, minutes_table, ["ad_id", "minute"], version, keep=F.col("key.minute") > cutoff)
    recent = sinks.read_keyed(spark, minutes_table, MINUTE_SCHEMA).where(F.col("minute") > cutoff)
    sinks.publish(ads.minute_counts_json(recent, newest, minutes), table, ["ad_id"], version)


def last_hour_trend_stream(spark: SparkSession, feed: str | DataFrame, table: str, minutes_table: str, checkpoint: str,
                           minutes: int = 60, trigger: str | None = "50 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per ad, clicks per minute of the last hour, republished whole each batch.

    Minute counts live in the state store; the watermark lets Spark drop
    minutes that can no longer enter the window.  Each batch merges changed
    minutes, keeps the last hour, and replaces the published trend so idle
    ads disappear.
    """
    clicks = _clicks(spark, feed, max_files_per_trigger).withWatermark("event_time", f"{minutes + 1} minutes")
    per_minute = (clicks.groupBy("ad_id", F.window("event_time", "1 minute"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select("ad_id", F.col("window.start").alias("minute"), "n"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        publish_trend(spark, batch, table, minutes_table, batch_id + 1, minutes)
        batch.unpersist()

    return start_foreach_batch(per_minute, handler, checkpoint, trigger, output_mode="update")


def dedup_stream(spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, trigger: str | None = "10 seconds",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """First record of each distinct click line, remembered across batches and restarts.

    The smallest offset per distinct line is a running minimum in the state
    store, so the answer does not depend on arrival order within or across
    batches.
    """
    log = open_feed(spark, feed, max_files_per_trigger).where(click_validity(need_area=True))
    fields = trimmed_fields()
    keys = [field.alias(f"f{i}") for i, field in enumerate(fields)]
    # The click day follows from the first field, so equal lines share a day.
    day = utc_day(F.timestamp_millis(fields[0].cast("bigint"))).alias("day")
    firsts = log.groupBy(day, *keys).agg(F.min("offset_id").alias("offset_id"))
    return _publish_counts(firsts, table, ["day", *[f"f{i}" for i in range(5)]], checkpoint, trigger)


def typed_dedup(firsts: DataFrame) -> DataFrame:
    """Type the published first records of :func:`dedup_stream`."""
    line = F.concat_ws(",", *[F.col(f"f{i}") for i in range(5)]).alias("value")
    return with_day(firsts.select("offset_id", line).select("offset_id", *typed_click_columns())).select(
        "offset_id", "event_time", "day", "area", "city_name", "user_id", "ad_id")


def top_ads_stream(spark: SparkSession, feed: str | DataFrame, table: str, totals_table: str, checkpoint: str,
                   support: float = 0.01, trigger: str | None = "10 seconds",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ads with at least ``support`` of all clicks so far, republished each batch.

    Per-ad counts are exact running counts in the state store (one entry per
    ad), so the published list is exact; the total is the sum of those counts.
    """
    totals = ads.ad_totals(parse_ad_clicks(open_feed(spark, feed, max_files_per_trigger))[0])

    def handler(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch.persist()
        sinks.upsert(batch, totals_table, ["ad_id"], version)
        totals_now = sinks.read_keyed(spark, totals_table, batch.schema)
        sinks.publish(ads.heavy_hitters(totals_now, support), table, ["ad_id"], version)
        batch.unpersist()

    return start_foreach_batch(totals, handler, checkpoint, trigger, output_mode="update")


def feed_progress_stream(messages: DataFrame, table: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """How far each partition of the click queue has been read, kept current in a keyed table.

    ``messages`` is a stream of queue messages as the Kafka source gives them:
    value (bytes), partition, offset and timestamp.  Messages that aren't valid
    clicks count as rejects.  The counts live in the state store, so a restart
    goes on from the checkpoint and neither order nor batches matter.
    """
    valid = click_validity("line")
    progress = messages.withColumn("line", F.col("value").cast("string")).groupBy(F.col("partition").alias("topic_partition")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~valid).alias("rejects"), F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_arrival"))
    return _publish_counts(progress, table, ["topic_partition"], checkpoint, trigger)
