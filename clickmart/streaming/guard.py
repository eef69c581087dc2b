"""Blacklist guard: block abusive users and keep their clicks out of the reports.

A streaming plan cannot read its own output, so the feedback loop runs in
``foreachBatch`` over keyed tables: batch ``b`` reads the blacklist and the
per-(user, day, ad) counts from before version ``b + 1``, drops listed users'
clicks, adds the accepted clicks' counts, and lists users whose count reached
the threshold under version ``b + 1``.  A replayed batch starts from the same
rows and changes nothing, also if others were blacklisted by hand meanwhile.
A flagged user is blocked from the next batch on, for every ad and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.timeparts import utc_minute_start
from clickmart.operators import ads
from clickmart.sources import sinks
from clickmart.sources.feed import open_feed, parse_ad_clicks, with_day
from clickmart.streaming.ad_streams import MINUTE_SCHEMA, publish_trend, rerank
from clickmart.streaming.runner import start_foreach_batch

MEMBERS = T.StructType([T.StructField("user_id", T.LongType())])
COUNT_KEYS = ["day", "user_id", "ad_id"]
GEO_KEYS = ["day", "area", "city_name", "ad_id"]


def seed_blacklist(existing: DataFrame, table: str) -> None:
    """Start the durable blacklist from ``existing`` (version 0) if it has no rows yet."""
    spark = existing.sparkSession
    if not sinks.has_rows(spark, table):
        sinks.add_members(ads.blacklisted_users(existing), table, "user_id", 0)


# Most distinct users of one micro-batch whose id set is broadcast to probe
# the blacklist; a larger batch joins by shuffle.
BATCH_USERS_BROADCAST_LIMIT = 1_000_000


def guard_batch(batch: DataFrame, version: int, blacklist_table: str, counts_table: str,
                threshold: int = 100) -> DataFrame:
    """Apply the guard to one batch of typed clicks; returns the accepted clicks.

    The blacklist can be far larger than a batch, so it is probed with the
    batch's own user ids: the (size-checked) id set is broadcast and the
    blacklist scan keeps only listed users of this batch.
    """
    spark = batch.sparkSession
    listed = sinks.read_members(spark, blacklist_table, MEMBERS, before=version)
    users = batch.select("user_id").distinct().persist()
    small = users.count() <= BATCH_USERS_BROADCAST_LIMIT
    hits = listed.join(F.broadcast(users) if small else users, "user_id", "left_semi")
    accepted = batch.join(F.broadcast(hits) if small else hits, "user_id", "left_anti").select(*batch.columns)
    deltas = ads.user_ad_daily_counts(accepted).persist()
    changed = sinks.add_counts(deltas, counts_table, COUNT_KEYS, version, partition_by="day")
    flagged = changed.where(F.col("click_count") >= threshold).select("user_id").distinct().persist()
    sinks.add_members(flagged, blacklist_table, "user_id", version)
    for df in (flagged, changed, deltas):
        df.unpersist()
    users.unpersist()
    return accepted


def guard_stream(spark: SparkSession, feed: str | DataFrame, blacklist: DataFrame, blacklist_table: str, counts_table: str,
                 checkpoint: str, threshold: int = 100, trigger: str | None = "1 second",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the guard over the feed, keeping the blacklist table current."""
    seed_blacklist(blacklist, blacklist_table)
    clicks = parse_ad_clicks(open_feed(spark, feed, max_files_per_trigger), need_area=True)[0]

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        guard_batch(batch, batch_id + 1, blacklist_table, counts_table, threshold)
        batch.unpersist()

    return start_foreach_batch(clicks, handler, checkpoint, trigger)


def guarded_reports_stream(spark: SparkSession, feed: str | DataFrame, blacklist: DataFrame, out: str, checkpoint: str,
                           threshold: int = 100, minutes: int = 60, trigger: str | None = "10 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Guard first, then daily geo counts, daily area top three and the last-hour trend.

    Tables under ``out``: ``blacklist``, ``user_counts``, ``geo_counts``,
    ``area_top3``, ``minutes`` and ``trend``.  All reports see accepted clicks
    only.
    """
    seed_blacklist(blacklist, f"{out}/blacklist")
    clicks = parse_ad_clicks(open_feed(spark, feed, max_files_per_trigger), need_area=True)[0]

    def handler(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch.persist()
        accepted = with_day(guard_batch(batch, version, f"{out}/blacklist", f"{out}/user_counts", threshold)).persist()
        geo_delta = accepted.groupBy(*GEO_KEYS).agg(F.count(F.lit(1)).alias("click_count"))
        geo = sinks.add_counts(geo_delta, f"{out}/geo_counts", GEO_KEYS, version, partition_by="day")
        sinks.upsert(rerank(spark, geo, f"{out}/geo_counts", geo_delta.schema), f"{out}/area_top3", ["day", "area"], version, "day")
        geo.unpersist()
        minutes_now = (accepted.groupBy("ad_id", utc_minute_start("event_time").alias("minute")).agg(F.count(F.lit(1)).alias("n")))
        changed = sinks.read_keyed(spark, f"{out}/minutes", MINUTE_SCHEMA, before=version).unionByName(minutes_now)
        changed = (changed.join(minutes_now.select("ad_id", "minute"), ["ad_id", "minute"], "left_semi")
                   .groupBy("ad_id", "minute").agg(F.sum("n").alias("n"))).persist()
        publish_trend(spark, changed, f"{out}/trend", f"{out}/minutes", version, minutes)
        changed.unpersist()
        accepted.unpersist()
        batch.unpersist()

    return start_foreach_batch(clicks, handler, checkpoint, trigger)
