"""Jobs that run again on what an earlier run left behind.  All rows are made up for the tests."""

import datetime
import os
import time

import pytest

from clickmart.__main__ import jobs, parameter
from clickmart.plans import actions_jobs, ad_jobs
from clickmart.sources import sinks
from clickmart.sources.tables import AD_CLICK_LOG
from clickmart.streaming import ad_streams, guard
from clickmart.streaming.runner import AVAILABLE_NOW, finish


@pytest.fixture
def root(spark, scratch):
    """A folder with a small feed and blacklist; returns a function that rewrites them."""
    folder = f"{scratch}/merge_{time.time_ns()}"

    def write(clicks, listed):
        made = f"{folder}_{time.time_ns()}"
        at = datetime.datetime(2026, 3, 1, 12)
        lines = [(k, 0, at, f"1772366400000,华北,北京,{user},7") for k, user in enumerate(clicks)]
        spark.createDataFrame(lines, AD_CLICK_LOG).write.parquet(f"{made}/ad_click_log.parquet")
        spark.createDataFrame([(u, at, "manual") for u in listed], "user_id long, blocked_at timestamp, reason string").write.parquet(
            f"{made}/ad_blacklist.parquet")
        return made

    return write


def test_blacklist_merges_lose_nobody(spark, root, scratch):
    table = f"{scratch}/members_{time.time_ns()}"

    def merge(clicks, listed):
        return sorted(r.user_id for r in ad_jobs.blacklist_merge(spark, root(clicks, listed), threshold=2, table_path=table).collect())

    assert merge([1, 1, 2], [50]) == [1, 50]
    assert merge([3, 3, 1], [50, 51]) == [1, 3, 50, 51]
    assert merge([3, 3, 1], [50, 51]) == [1, 3, 50, 51]


def test_guard_sees_members_merged_while_it_runs(spark, root, scratch):
    table, counts = f"{scratch}/guard_{time.time_ns()}", f"{scratch}/counts_{time.time_ns()}"
    batch = spark.createDataFrame([(k, datetime.datetime(2026, 3, 1), "华北", "北京", u, 7) for k, u in enumerate([1, 2, 9])],
                                  "offset_id long, event_time timestamp, area string, city_name string, user_id long, ad_id long")
    assert guard.guard_batch(batch, 1, table, counts).count() == 3
    ad_jobs.blacklist_merge(spark, root([9, 9], []), threshold=2, table_path=table)
    assert sorted(r.user_id for r in guard.guard_batch(batch, 2, table, counts).collect()) == [1, 2]


def test_late_click_on_an_open_day_is_dropped(spark, scratch):
    folder, out = f"{scratch}/late_{time.time_ns()}", f"{scratch}/late_out_{time.time_ns()}"
    arrival = datetime.datetime(2026, 3, 1, 15)  # the clicks happened at 14:00 and 12:00
    rows = [(1, 0, arrival, "1772373600000,华北,北京,1,7"), (2, 0, arrival, "1772366400000,华北,北京,2,7")]
    spark.createDataFrame(rows, AD_CLICK_LOG).write.parquet(folder)
    finish(ad_streams.watermarked_geo_stream(spark, folder, f"{out}/t", f"{out}/ck", "2 hours", AVAILABLE_NOW))
    got = sinks.read_keyed(spark, f"{out}/t", "day date, area string, city_name string, ad_id bigint, click_count bigint")
    assert [r.click_count for r in got.collect()] == [1]


def test_report_returns_only_the_rows_of_its_run(spark, data_dir, scratch):
    table = f"report_{time.time_ns()}"
    for _ in range(2):
        assert actions_jobs.category_top10_report(spark, os.path.join(data_dir, "sf0.001"), table=table).count() == 10
    assert spark.table(table).count() == 20


def test_replaced_table_leaves_no_copies(spark, scratch):
    name = f"replaced_{time.time_ns()}"
    for rows in (3, 5):
        assert sinks.replace_table(spark.range(rows), name).count() == rows
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(name)] == [name]
    assert [f for f in os.listdir(f"{scratch}/warehouse") if f.startswith(name)] == [name]


def test_files_without_a_table_are_left_alone(spark, scratch):
    name = f"stray_{time.time_ns()}"
    spark.range(7).write.parquet(f"{scratch}/warehouse/{name}")  # as a catalog that forgets its tables leaves them
    assert sinks.replace_table(spark.range(2), name).count() == 2
    assert spark.read.parquet(f"{scratch}/warehouse/{name}").count() == 7


def test_replayed_guard_batch_ignores_later_merges(spark, root, scratch):
    table, counts = f"{scratch}/guard_{time.time_ns()}", f"{scratch}/counts_{time.time_ns()}"
    batch = spark.createDataFrame([(k, datetime.datetime(2026, 3, 1), "华北", "北京", u, 7) for k, u in enumerate([1, 2, 9, 9])],
                                  "offset_id long, event_time timestamp, area string, city_name string, user_id long, ad_id long")
    assert sorted(r.user_id for r in guard.guard_batch(batch, 1, table, counts, 3).collect()) == [1, 2, 9, 9]
    ad_jobs.blacklist_merge(spark, root([1, 1], []), threshold=2, table_path=table)
    for _ in range(2):  # the same batch again: accepted as before, and counted once
        assert sorted(r.user_id for r in guard.guard_batch(batch, 1, table, counts, 3).collect()) == [1, 2, 9, 9]
    assert sorted(r.user_id for r in guard.guard_batch(batch, 2, table, counts, 3).collect()) == [2, 9, 9]
    now = sinks.read_keyed(spark, counts, "day date, user_id long, ad_id long, click_count long")
    assert sorted((r.user_id, r.click_count) for r in now.collect()) == [(1, 1), (2, 2), (9, 4)]
    assert sorted(r.user_id for r in sinks.read_members(spark, table, guard.MEMBERS).collect()) == [1, 9]


def test_command_line_parameters_keep_their_kind():
    job = jobs()["category_top10_with_conditions"]
    assert parameter(job, "task_id", "007") == "007" and parameter(job, "task_id", "1e3") == "1e3"
    assert parameter(job, "professionals", "teacher") == ["teacher"]
    assert parameter(job, "city_ids", "5,6") == ["5", "6"]
    assert parameter(job, "min_age", "30") == 30 and parameter(job, "max_age", "none") is None
