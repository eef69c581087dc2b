"""Stream jobs run over a feed folder until it is drained, then read back.

Each job takes a session and the folder holding the tables, streams the
feed table with ``availableNow`` into a fresh folder under the shared
checkpoint root, and returns the published result.  A production deployment
calls the functions of :mod:`clickmart.streaming` directly, with a Kafka or
file feed, a processing-time trigger and a long-lived checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import ads
from clickmart.operators.common import estimated_bytes
from clickmart.session import partitions_for, shuffle_partitions, table_path, work_folder
from clickmart.sources import sinks
from clickmart.sources.tables import read_table
from clickmart.streaming import ad_streams as st
from clickmart.streaming import guard
from clickmart.streaming.runner import AVAILABLE_NOW, finish

def _feed(root: str) -> str:
    return table_path(root, "ad_click_log")


def _sized(spark: SparkSession, root: str):
    """Shuffle and state partitions sized to the feed for a run to completion."""
    return shuffle_partitions(spark, partitions_for(spark, estimated_bytes(read_table(spark, root, "ad_click_log"))))


def ad_click_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a day-partitioned click table (and a rejects table)."""
    base = work_folder(spark, "ad_click_ingest")
    with _sized(spark, root):
        finish(*st.ingest_clicks(spark, _feed(root), base, f"{base}/_checkpoints", AVAILABLE_NOW,
                                 max_files_per_trigger))
    return spark.read.parquet(f"{base}/clicks").select("offset_id", "event_time", "day", "area", "city_name",
                                                       "user_id", "ad_id")


def ad_click_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running all-time clicks per ad."""
    base = work_folder(spark, "ad_click_totals")
    with _sized(spark, root):
        finish(st.ad_totals_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table", "ad_id bigint, click_count bigint")


def user_ad_daily_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running clicks per day, user and ad."""
    base = work_folder(spark, "user_ad_daily_counts")
    with _sized(spark, root):
        finish(st.user_ad_daily_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table",
                            "day date, user_id bigint, ad_id bigint, click_count bigint")


def daily_area_city_ad_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running clicks per day, area, city and ad."""
    base = work_folder(spark, "daily_area_city_ad_counts")
    with _sized(spark, root):
        finish(st.daily_geo_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table",
                            "day date, area string, city_name string, ad_id bigint, click_count bigint")


def watermarked_daily_geo_counts_stream(spark: SparkSession, root: str, delay: str = "2 hours") -> DataFrame:
    """Daily area-city-ad counts with bounded state and a lateness limit."""
    base = work_folder(spark, "watermarked_geo_counts")
    with _sized(spark, root):
        finish(st.watermarked_geo_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", delay,
                                         AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table",
                            "day date, area string, city_name string, ad_id bigint, click_count bigint")


def daily_area_top3_ads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per day and area, the three most clicked ads as JSON, kept current."""
    base = work_folder(spark, "daily_area_top3_ads")
    with _sized(spark, root):
        finish(st.daily_top3_stream(spark, _feed(root), f"{base}/table", f"{base}/counts", f"{base}/_checkpoint",
                                    3, AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table", "day date, area string, ads_json string")


def batch_area_top2_ads_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch, the two most clicked ads of each area within that batch."""
    base = work_folder(spark, "batch_area_top2_ads")
    with _sized(spark, root):
        finish(st.batch_top2_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", 2, AVAILABLE_NOW,
                                    max_files_per_trigger))
    return sinks.read_keyed(spark, f"{base}/table", "batch_id bigint, area string, ads_json string")


def last_hour_ad_trend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per ad, clicks per minute over the last hour, replaced each batch."""
    base = work_folder(spark, "last_hour_ad_trend")
    with _sized(spark, root):
        finish(st.last_hour_trend_stream(spark, _feed(root), f"{base}/table", f"{base}/minutes",
                                         f"{base}/_checkpoint", 60, AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table", "ad_id bigint, minutes_json string")


def ad_click_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """The first record of each distinct click line."""
    base = work_folder(spark, "ad_click_dedup")
    with _sized(spark, root):
        finish(st.dedup_stream(spark, _feed(root), f"{base}/table", f"{base}/_checkpoint", AVAILABLE_NOW))
    firsts = sinks.read_keyed(spark, f"{base}/table",
                              "day date, f0 string, f1 string, f2 string, f3 string, f4 string, offset_id bigint")
    return st.typed_dedup(firsts)


def approx_top_ads_stream(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Ads with at least one percent of all clicks, kept current."""
    base = work_folder(spark, "top_ads")
    with _sized(spark, root):
        finish(st.top_ads_stream(spark, _feed(root), f"{base}/table", f"{base}/totals", f"{base}/_checkpoint",
                                 support, AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table", "ad_id bigint, clicks_est double")


def blacklist_guard_stream(spark: SparkSession, root: str, threshold: int = 100,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The final blacklist after guarding the whole feed."""
    base = work_folder(spark, "blacklist_guard")
    with _sized(spark, root):
        finish(guard.guard_stream(spark, _feed(root), read_table(spark, root, "ad_blacklist"), f"{base}/blacklist",
                                  f"{base}/counts", f"{base}/_checkpoint", threshold, AVAILABLE_NOW,
                                  max_files_per_trigger))
    return sinks.read_members(spark, f"{base}/blacklist", guard.MEMBERS)


def guarded_ad_reports_stream(spark: SparkSession, root: str, threshold: int = 100,
                              max_files_per_trigger: int | None = None, out: str | None = None) -> DataFrame:
    """Daily area-city-ad counts of accepted clicks after the blacklist guard.

    The same run also publishes the daily area top three and the last-hour
    trend of accepted clicks.  All three are keyed tables in the folder
    ``out``: ``geo_counts``, ``area_top3`` and ``trend``.
    """
    base = out or work_folder(spark, "guarded_ad_reports")
    with _sized(spark, root):
        finish(guard.guarded_reports_stream(spark, _feed(root), read_table(spark, root, "ad_blacklist"), base,
                                            f"{base}/_checkpoint", threshold, 60, AVAILABLE_NOW, max_files_per_trigger))
    return sinks.read_keyed(spark, f"{base}/geo_counts",
                            "day date, area string, city_name string, ad_id bigint, click_count bigint")


def ad_feed_progress(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Progress per queue partition after all ``messages``, a stream that ends."""
    base = work_folder(spark, "ad_feed_progress")
    finish(st.feed_progress_stream(messages, f"{base}/table", f"{base}/_checkpoint", AVAILABLE_NOW))
    return sinks.read_keyed(spark, f"{base}/table",
                            "topic_partition int, messages bigint, rejects bigint, last_offset bigint, last_arrival timestamp")


def ad_count_upsert(earlier: DataFrame, later: DataFrame, table: str) -> DataFrame:
    """Merge the counts of ``later`` into a table holding ``earlier``'s counts.

    The table gets the earlier slice's counts (version 1), then the later
    slice's are added to them (version 2); the earlier slice isn't read again,
    and only counts that change are written.
    """
    keys = ["day", "area", "city_name", "ad_id"]
    for version, clicks in enumerate((earlier, later), 1):
        counts = ads.daily_area_city_ad_counts(clicks).persist()
        sinks.add_counts(counts, table, keys, version, partition_by="day").unpersist()
        counts.unpersist()
    return sinks.read_keyed(earlier.sparkSession, table, counts.schema)
