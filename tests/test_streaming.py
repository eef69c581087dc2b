"""Streams over a feed of separate files: golden answers, restarts and replays."""

import datetime
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from clickmart.sources import sinks
from clickmart.sources.feed import read_feed_stream
from clickmart.sources.tables import AD_BLACKLIST, AD_CLICK_LOG
from clickmart.streaming import ad_streams as st
from clickmart.streaming import guard
from clickmart.streaming.runner import AVAILABLE_NOW, finish
from tests.golden import FEED_BATCHES


def write_feed(spark, folder, batches, first_offset=1):
    """One Parquet file per micro-batch, with increasing modification times."""
    offset = first_offset
    now = time.time() - 1000
    for i, lines in enumerate(batches):
        rows = []
        for line in lines:
            rows.append((offset, 0, datetime.datetime(2019, 6, 21, 5, 0, 0), line))
            offset += 1
        part = f"{folder}/part{i:03d}"
        spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.mode("overwrite").parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/batch{i:03d}.parquet")
                os.utime(f"{folder}/batch{i:03d}.parquet", (now + i * 10, now + i * 10))
    return offset


@pytest.fixture()
def feed(spark, scratch, request):
    folder = f"{scratch}/feed_{request.node.name}"
    os.makedirs(folder, exist_ok=True)
    write_feed(spark, folder, FEED_BATCHES)
    return folder


def test_guard_blocks_from_next_batch(spark, scratch, feed):
    out = f"{scratch}/guarded_{time.time_ns()}"
    empty = spark.createDataFrame([], AD_BLACKLIST)
    finish(guard.guarded_reports_stream(spark, feed, empty, out, f"{out}/_ck", threshold=2,
                                        trigger=AVAILABLE_NOW, max_files_per_trigger=1))
    members = sorted(r.user_id for r in sinks.read_keyed(spark, f"{out}/blacklist", guard.MEMBERS).collect())
    assert members == [100, 103]
    geo = sinks.read_keyed(spark, f"{out}/geo_counts", "day date, area string, city_name string, ad_id bigint, "
                                                       "click_count bigint")
    assert geo.agg(F.sum("click_count")).first()[0] == 5
    assert geo.where("ad_id = 2").count() == 0


def test_running_totals_rankings_and_trend(spark, scratch, feed):
    out = f"{scratch}/reports_{time.time_ns()}"
    finish(st.ad_totals_stream(spark, feed, f"{out}/totals", f"{out}/ck1", AVAILABLE_NOW, 1))
    totals = {r.ad_id: r.click_count for r in sinks.read_keyed(spark, f"{out}/totals",
                                                                "ad_id bigint, click_count bigint").collect()}
    assert totals == {5: 3, 1: 2, 2: 1}
    finish(st.daily_top3_stream(spark, feed, f"{out}/top3", f"{out}/counts", f"{out}/ck2", 3, AVAILABLE_NOW, 1))
    top3 = {r.area: r.ads_json for r in sinks.read_keyed(spark, f"{out}/top3",
                                                          "day date, area string, ads_json string").collect()}
    assert top3 == {"华东": '[{"5":3},{"2":1}]', "华北": '[{"1":2}]'}
    finish(st.last_hour_trend_stream(spark, feed, f"{out}/trend", f"{out}/minutes", f"{out}/ck3", 60,
                                     AVAILABLE_NOW, 1))
    trend = {r.ad_id: r.minutes_json for r in sinks.read_keyed(spark, f"{out}/trend",
                                                                "ad_id bigint, minutes_json string").collect()}
    assert trend == {1: '[{"04:47":1}]', 2: '[{"03:48":1}]', 5: '[{"03:48":1}]'}


def test_jobs_take_any_stream_with_the_feed_columns(spark, scratch, feed):
    out = f"{scratch}/any_{time.time_ns()}"
    # The columns that the Kafka reader gives, here from files.
    log = read_feed_stream(spark, feed, 1).select("offset_id", "topic_partition", "arrival_time", "value")
    finish(st.ad_totals_stream(spark, log, f"{out}/totals", f"{out}/ck1", AVAILABLE_NOW))
    totals = sinks.read_keyed(spark, f"{out}/totals", "ad_id bigint, click_count bigint").collect()
    assert {r.ad_id: r.click_count for r in totals} == {5: 3, 1: 2, 2: 1}
    finish(guard.guard_stream(spark, log, spark.createDataFrame([], AD_BLACKLIST), f"{out}/blacklist", f"{out}/users",
                              f"{out}/ck2", 2, AVAILABLE_NOW))
    assert sorted(r.user_id for r in sinks.read_keyed(spark, f"{out}/blacklist", guard.MEMBERS).collect()) == [100, 103]


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    folder = f"{scratch}/feed_restart_{time.time_ns()}"
    os.makedirs(folder)
    write_feed(spark, folder, FEED_BATCHES[:2])
    out = f"{scratch}/ingest_{time.time_ns()}"
    finish(*st.ingest_clicks(spark, folder, out, f"{out}/_ck", AVAILABLE_NOW, 1))
    assert spark.read.parquet(f"{out}/clicks").count() == 5
    # A new file lands; the restarted query reads only what it has not seen.
    later = f"{scratch}/feed_later_{time.time_ns()}"
    os.makedirs(later)
    write_feed(spark, later, [FEED_BATCHES[2]], first_offset=100)
    os.rename(f"{later}/batch000.parquet", f"{folder}/batch002.parquet")
    finish(*st.ingest_clicks(spark, folder, out, f"{out}/_ck", AVAILABLE_NOW, 1))
    clicks = spark.read.parquet(f"{out}/clicks")
    assert clicks.count() == 6
    assert clicks.select("offset_id").distinct().count() == 6
    assert spark.read.parquet(f"{out}/rejects").count() == 1


COUNTS = "day date, ad_id bigint, click_count bigint"


def counts_of(spark, path, **read):
    return sorted((r.day.day, r.ad_id, r.click_count) for r in sinks.read_keyed(spark, path, COUNTS, **read).collect())


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_keyed_table_keeps_the_newest_rows(spark, scratch, monkeypatch, partition_by):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    path = f"{scratch}/keyed_{time.time_ns()}"

    def rows(*values):
        return spark.createDataFrame([(datetime.date(2026, 3, d), a, n) for d, a, n in values], COUNTS)

    keys = ["day", "ad_id"]
    sinks.upsert(rows((1, 1, 5), (2, 1, 7), (2, 2, 1)), path, keys, 1, partition_by)
    files = len(glob.glob(f"{path}/**/*.parquet", recursive=True))
    sinks.upsert(rows((2, 2, 4), (3, 9, 1)), path, keys, 2, partition_by)
    changed = spark.read.parquet(*glob.glob(f"{path}/**/*.parquet", recursive=True)).where("version = 2")
    assert changed.count() == 2 and files  # only what changed is written
    for _ in range(2):  # compacts, then replays
        sinks.upsert(rows((3, 9, 8)), path, keys, 3, partition_by, deleted=rows((1, 1, 0)))
        assert counts_of(spark, path) == [(2, 1, 7), (2, 2, 4), (3, 9, 8)]
        assert counts_of(spark, path, before=3) == [(1, 1, 5), (2, 1, 7), (2, 2, 4), (3, 9, 1)]
    assert len(os.listdir(path)) == 2
    if partition_by:
        assert counts_of(spark, path, partitions=["2026-03-02"]) == [(2, 1, 7), (2, 2, 4)]
    for _ in range(2):
        sinks.add_counts(rows((3, 9, 2), (4, 1, 1)), path, keys, 4, partition_by=partition_by)
        assert counts_of(spark, path) == [(2, 1, 7), (2, 2, 4), (3, 9, 10), (4, 1, 1)]
    for _ in range(2):
        sinks.publish(rows((4, 1, 1), (5, 5, 5)), path, keys, 5, partition_by)
        assert counts_of(spark, path) == [(4, 1, 1), (5, 5, 5)]


def test_member_merge_is_idempotent(spark, scratch):
    path = f"{scratch}/members_{time.time_ns()}"
    for version, ids in enumerate(([1, 1, 2], [2, 3], [2, 3])):
        sinks.add_members(spark.createDataFrame([(i,) for i in ids], "user_id bigint"), path, "user_id", version)
    assert sorted(r.user_id for r in sinks.read_keyed(spark, path, guard.MEMBERS).collect()) == [1, 2, 3]


def test_batch_top2_ranks_each_batch_alone(spark, scratch, feed):
    out = f"{scratch}/top2_{time.time_ns()}"
    finish(st.batch_top2_stream(spark, feed, f"{out}/t", f"{out}/ck", 2, AVAILABLE_NOW, 1))
    got = {(r.batch_id, r.area): r.ads_json for r in
           sinks.read_keyed(spark, f"{out}/t", "batch_id bigint, area string, ads_json string").collect()}
    assert got == {(0, "华东"): '[{"5":2}]', (0, "华北"): '[{"1":1}]',
                   (1, "华东"): '[{"2":1},{"5":1}]', (2, "华北"): '[{"1":1}]'}


def test_watermark_drops_clicks_later_than_the_delay(spark, scratch):
    # Invented feed: the third batch brings a click from the previous day,
    # after the watermark (newest click minus two hours) has passed that day.
    folder = f"{scratch}/feed_late_{time.time_ns()}"
    os.makedirs(folder)
    write_feed(spark, folder, [["1561088760000,华东,杭州,103,5"],
                               ["1561111200000,华东,杭州,103,5"],
                               ["1561000000000,华东,杭州,104,5"]])
    out = f"{scratch}/wm_{time.time_ns()}"
    finish(st.watermarked_geo_stream(spark, folder, f"{out}/t", f"{out}/ck", "2 hours", AVAILABLE_NOW, 1))
    got = sorted((str(r.day), r.click_count) for r in sinks.read_keyed(
        spark, f"{out}/t", "day date, area string, city_name string, ad_id bigint, click_count bigint").collect())
    assert got == [("2019-06-21", 2)]
