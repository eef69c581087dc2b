"""Streams over the sf0.01 feed cut into files equal their batch results, across a restart."""

import os
import time

import pytest
from pyspark.sql import functions as F

from clickmart.plans import ad_jobs
from clickmart.sources import sinks
from clickmart.sources.tables import read_table
from clickmart.streaming import ad_streams as st
from clickmart.streaming import guard
from clickmart.streaming.runner import AVAILABLE_NOW, finish


@pytest.fixture(scope="module")
def feed_parts(spark, scratch, data_dir):
    """The feed split by offset into eight files, landed in two rounds."""
    root = os.path.join(data_dir, "sf0.01")
    staged = f"{scratch}/feed_staged_{time.time_ns()}"
    log = read_table(spark, root, "ad_click_log")
    log.repartitionByRange(8, "offset_id").sortWithinPartitions("offset_id").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = f"{scratch}/feed_landing_{time.time_ns()}"
    os.makedirs(landing)
    now = time.time() - 1000
    for i, name in enumerate(files):
        os.utime(f"{staged}/{name}", (now + i, now + i))
    return root, staged, files, landing


def land(staged, files, landing):
    for name in files:
        os.rename(f"{staged}/{name}", f"{landing}/{name}")


def test_guard_and_counts_survive_a_restart(spark, scratch, feed_parts):
    root, staged, files, landing = feed_parts
    out = f"{scratch}/restart_{time.time_ns()}"
    blacklist = read_table(spark, root, "ad_blacklist")
    for part in (files[:3], files[3:]):
        land(staged, part, landing)
        finish(guard.guard_stream(spark, landing, blacklist, f"{out}/bl", f"{out}/counts", f"{out}/ck_guard",
                                  100, AVAILABLE_NOW, 1),
               st.daily_geo_stream(spark, landing, f"{out}/geo", f"{out}/ck_geo", AVAILABLE_NOW, 2),
               st.ad_totals_stream(spark, landing, f"{out}/totals", f"{out}/ck_totals", AVAILABLE_NOW, 3),
               st.user_ad_daily_stream(spark, landing, f"{out}/uad", f"{out}/ck_uad", AVAILABLE_NOW, 2),
               st.daily_top3_stream(spark, landing, f"{out}/top3", f"{out}/top3_counts", f"{out}/ck_top3", 3,
                                    AVAILABLE_NOW, 1))
    members = {r.user_id for r in sinks.read_keyed(spark, f"{out}/bl", guard.MEMBERS).collect()}
    expected = {r.user_id for r in ad_jobs.blacklist_merge(spark, root).collect()}
    assert members == expected
    geo = sinks.read_keyed(spark, f"{out}/geo", "day date, area string, city_name string, ad_id bigint, "
                                                "click_count bigint")
    assert sorted(geo.collect()) == sorted(ad_jobs.daily_area_city_ad_counts(spark, root).collect())
    assert geo.agg(F.sum("click_count")).first()[0] == ad_jobs.parse_ad_clicks(spark, root).where("area <> ''").count()
    totals = sinks.read_keyed(spark, f"{out}/totals", "ad_id bigint, click_count bigint")
    assert sorted(totals.collect()) == sorted(ad_jobs.ad_totals(spark, root).collect())
    uad = sinks.read_keyed(spark, f"{out}/uad", "day date, user_id bigint, ad_id bigint, click_count bigint")
    assert sorted(uad.collect()) == sorted(ad_jobs.user_ad_daily_counts(spark, root).collect())
    top3 = sinks.read_keyed(spark, f"{out}/top3", "day date, area string, ads_json string")
    assert sorted(top3.collect()) == sorted(ad_jobs.daily_area_top3_ads(spark, root).where("area <> ''").collect())
