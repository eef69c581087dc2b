"""Batch jobs over the ad-click feed: parsing, abuse, rankings and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import ads
from clickmart.operators.abuse_model import score_abusers
from clickmart.operators.daily_abuse import abuse_scores
from clickmart.session import work_folder
from clickmart.sources.feed import parse_ad_clicks as parse
from clickmart.sources.feed import with_day
from clickmart.sources.sinks import merge_members
from clickmart.sources.tables import read_table


def _clicks(spark: SparkSession, root: str, *keep: str, need_area: bool = False) -> DataFrame:
    return parse(read_table(spark, root, "ad_click_log"), *keep, need_area=need_area)[0]


def parse_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Typed clicks of the feed; see :func:`ad_click_rejects` for the rest."""
    return _clicks(spark, root)


def ad_click_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that are not valid clicks: ``offset_id, value``."""
    return parse(read_table(spark, root, "ad_click_log"))[1]


def abusive_users(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Users with a (day, ad) click count at or above the threshold."""
    return ads.abusive_users(_clicks(spark, root), threshold)


def abuser_first_flag(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """The click that first flagged each abusive user."""
    return ads.abuser_first_flag(_clicks(spark, root), threshold)


def drop_blacklisted_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks of users not on the blacklist."""
    return ads.drop_blacklisted(_clicks(spark, root), read_table(spark, root, "ad_blacklist"))


def blacklist_merge(spark: SparkSession, root: str, threshold: int = 100, table_path: str | None = None) -> DataFrame:
    """Merge newly flagged users into the durable blacklist table and read it back.

    Everybody on the existing blacklist is merged too, also users added to it
    since the last merge.  Nobody is ever removed, and merging again what is
    there changes nothing.  A guard stream on the table sees new members in its
    next batch.
    """
    spark_path = table_path or work_folder(spark, "ad_blacklist")
    existing = ads.blacklisted_users(read_table(spark, root, "ad_blacklist"))
    new = ads.abusive_users(_clicks(spark, root), threshold).select("user_id")
    return merge_members(existing.unionByName(new), spark_path, "user_id")


def daily_area_top3_ads(spark: SparkSession, root: str) -> DataFrame:
    """Per day and area, the three most clicked ads as a JSON list."""
    return ads.daily_area_top_ads(_clicks(spark, root), 3)


def last_hour_ad_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per ad, clicks per minute over the hour ending at ``as_of`` (default: newest click)."""
    clicks = _clicks(spark, root)
    return ads.minute_trend(clicks, as_of if as_of is not None else ads.newest_click_time(clicks))


def late_click_audit(spark: SparkSession, root: str, delay_minutes: float = 10) -> DataFrame:
    """Per click day, late arrivals and the worst lag."""
    return ads.late_click_audit(_clicks(spark, root, "arrival_time"), delay_minutes * 60)


def ad_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per ad and hour."""
    return ads.ad_hourly_counts(_clicks(spark, root))


def daily_area_active_ad_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and clicks per day and area."""
    return ads.daily_area_active_users(_clicks(spark, root))


def blacklisted_click_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of clicks by blacklisted users."""
    return ads.blacklisted_click_share(_clicks(spark, root), read_table(spark, root, "ad_blacklist"))


def area_ad_share(spark: SparkSession, root: str) -> DataFrame:
    """Each ad's share of its area's clicks."""
    return ads.area_ad_share(_clicks(spark, root))


def approx_distinct_users_per_ad_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per ad and day."""
    return ads.approx_distinct_users_per_ad_day(_clicks(spark, root))


def ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time clicks per ad, as the stream counts them."""
    return ads.ad_totals(_clicks(spark, root, need_area=True))


def user_ad_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per day, user and ad, as the stream counts them."""
    return ads.user_ad_daily_counts(_clicks(spark, root, need_area=True))


def daily_area_city_ad_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per day, area, city and ad, as the stream counts them."""
    return ads.daily_area_city_ad_counts(_clicks(spark, root, need_area=True))


def ad_click_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill of the dedup stream: the first record of each distinct click line."""
    return ads.first_of_each_click(read_table(spark, root, "ad_click_log"))


def top_ads(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Batch backfill of the top-ads stream: ads with at least ``support`` of all clicks."""
    return ads.heavy_hitter_ads(_clicks(spark, root), support)


def ad_clicks_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Typed clicks with their UTC day, as the ingest stream lands them."""
    return with_day(_clicks(spark, root, need_area=True)).select("offset_id", "event_time", "day", "area", "city_name",
                                                 "user_id", "ad_id")


def abusive_click_model(spark: SparkSession, root: str, test_percent: int = 20) -> DataFrame:
    """Every clicking user scored as a likely abuser, labelled by the blacklist."""
    return score_abusers(_clicks(spark, root), read_table(spark, root, "ad_blacklist"), test_percent)


def ad_click_abuse_scores_by_day(spark: SparkSession, root: str, split_day: str = "2026-03-21", cut: float = 0.5) -> DataFrame:
    """Per day, users whose clicks look like abuse, to review before blocking."""
    return abuse_scores(_clicks(spark, root), read_table(spark, root, "ad_click_reviews"), split_day, cut)


def billable_ad_clicks(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Clicks to charge advertisers for, per day and ad, without retries and blocked users."""
    return ads.billable_clicks(read_table(spark, root, "ad_click_log"), read_table(spark, root, "ad_blacklist"), threshold)
