"""Purchases, attribution, searches and recommendations on small rows made up for the tests."""

import collections
import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickmart.functions.text import fold_keyword
from clickmart.operators import ads, purchases, visitors
from clickmart.operators.daily_abuse import abuse_scores
from clickmart.sources.tables import AD_BLACKLIST, AD_CLICK_LOG, AD_CLICK_REVIEWS, USER_VISIT_ACTION
from clickmart.streaming.ad_streams import feed_progress_stream
from clickmart.streaming.runner import AVAILABLE_NOW, finish
from clickmart.sources import sinks

SPLITS = [{}, {"hot_rows": 20, "slice_rows": 7}]


def actions(spark, rows):
    """Action rows from dicts; every field not given is null."""
    names = USER_VISIT_ACTION.fieldNames()
    return spark.createDataFrame([tuple({"action_id": k, "date": "2026-03-01", "session_id": "s", "page_id": 1, "user_id": 1,
                                         "action_time": "2026-03-01 10:00:00", **r}.get(n) for n in names) for k, r in enumerate(rows)], USER_VISIT_ACTION)


def test_pairs_also_of_a_very_large_basket(spark, monkeypatch):
    monkeypatch.setattr(purchases, "PAIR_STEP", 7)
    lists = ["1,2,2,3", "3, 2,n/a,", "5", "n/a", ",".join(map(str, range(60))), None]
    got = purchases.bought_together(actions(spark, [{"pay_product_ids": x} for x in lists] + [{"order_product_ids": "1,2", "pay_product_ids": "1,2"}]))
    sets = [{1, 2, 3}, {2, 3}, {5}, set(range(60))]
    want = collections.Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    each = collections.Counter(p for s in sets for p in s)
    rows = got.collect()
    assert {(r.product_a, r.product_b): r.baskets for r in rows} == want and len(rows) == len(want)
    assert all(r.lift == pytest.approx(4 * r.baskets / (each[r.product_a] * each[r.product_b])) for r in rows)


def test_a_payment_settles_orders_up_to_its_time(spark):
    at = "2026-03-0{} 10:00:00".format
    rows = [{"action_time": at(1), "order_product_ids": "1,1,2,3"}, {"action_time": at(2), "order_product_ids": "1,2", "session_id": "t"},
            {"action_time": at(2), "pay_product_ids": "1"}, {"action_time": at(1), "pay_product_ids": "2", "session_id": "u"},
            {"action_time": at(3), "order_product_ids": "3"}, {"action_time": "soon", "order_product_ids": "9"},
            {"action_time": at(1), "order_product_ids": "1", "user_id": 2}]
    got = {(r.user_id, r.product_id): (r.orders, r.first_ordered_at.day, r.last_ordered_at.day) for r in purchases.unpaid_orders(actions(spark, rows)).collect()}
    assert got == {(1, 2): (1, 2, 2), (1, 3): (2, 1, 3), (2, 1): (1, 1, 1)}


@pytest.mark.parametrize("slicing", SPLITS)
def test_payments_go_to_the_last_click_of_the_week(spark, slicing):
    rng, start = random.Random(1), datetime.datetime(2026, 3, 1)
    clicks = [(k, start + datetime.timedelta(hours=rng.randrange(600)), "华北", "北京", 1 if k % 2 else rng.randrange(2, 30), rng.randrange(8)) for k in range(300)]
    clicks += [(400, start, "", "北京", 50, 1), (401, start, "", "北京", 50, 2)]  # equal times: the larger offset counts
    pays = [(1 if k % 2 else rng.randrange(2, 30), start + datetime.timedelta(hours=rng.randrange(900))) for k in range(120)]
    pays += [(50, start), (50, start + datetime.timedelta(days=7)), (50, start + datetime.timedelta(days=7, seconds=1)), (99, start)]
    log = actions(spark, [{"user_id": u, "action_time": t.strftime("%Y-%m-%d %H:%M:%S"), "pay_category_ids": "1"} for u, t in pays])
    table = spark.createDataFrame(clicks, "offset_id long, event_time timestamp, area string, city_name string, user_id long, ad_id long")
    want = {ad: [n, 0, set()] for ad, n in collections.Counter(c[5] for c in clicks).items()}
    for user, t in pays:
        near = [(c[1], c[0], c[5]) for c in clicks if c[4] == user and t - datetime.timedelta(days=7) <= c[1] <= t]
        if near:
            want[max(near)[2]][1] += 1
            want[max(near)[2]][2].add(user)
    got = {r.ad_id: (r.clicks, r.payments, r.paying_users) for r in purchases.ad_attribution(table, log, **slicing).collect()}
    assert got == {ad: (n, p, len(users)) for ad, (n, p, users) in want.items()}


@pytest.mark.parametrize("slicing", SPLITS)
def test_searches_that_lead_to_a_click(spark, slicing):
    rng, rows = random.Random(2), []
    for k in range(400):
        what = rng.choice([{"search_keyword": rng.choice(["Ａｐｐｌｅ", "apple ", "pear", " ", ""])}, {"click_category_id": 3}, {}, {"pay_category_ids": "1"}])
        rows.append({"session_id": "busy" if k % 3 else f"s{k % 20}", "action_time": f"2026-03-01 10:00:{rng.randrange(60):02d}", **what})
    want = collections.defaultdict(lambda: [0, 0])
    for session in {r["session_id"] for r in rows}:
        now = None
        for _, _, r in sorted((r["action_time"], k, r) for k, r in enumerate(rows) if r["session_id"] == session):
            if "search_keyword" in r:
                now = [fold_keyword(r["search_keyword"]), False]
                want[now[0]][0] += 1
            elif "click_category_id" in r and now and not now[1]:
                now[1] = True
                want[now[0]][1] += 1
    want.pop("")
    got = {r.keyword: [r.searches, r.clicked] for r in visitors.search_click_through(actions(spark, rows), **slicing).collect()}
    assert got == want


def test_retention_counts_each_user_once_a_day(spark):
    rows = [{"user_id": u, "date": d} for u, d in [(1, "2026-03-01"), (1, "2026-03-01"), (1, "2026-03-03"), (2, "2026-03-01"), (3, "2026-03-03"), (3, "x")]]
    got = {(r.first_day.day, r.day_no): (r.users, r.cohort_users, r.retention) for r in visitors.user_retention(actions(spark, rows)).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 2): (1, 2, 0.5), (3, 0): (1, 1, 1.0)}


def test_abuse_is_found_on_days_not_learned_from(spark):
    rng, clicks, reviews = random.Random(4), [], []
    for day in range(1, 29):
        for user in range(30):
            abuse = (user + day) % 10 == 0
            at = datetime.datetime(2026, 3, day, 9)
            for k in range(rng.randrange(60, 120) if abuse else rng.randrange(1, 12)):
                clicks.append((len(clicks), at + datetime.timedelta(seconds=k * 7), "", "北京", user, 5 if abuse else rng.randrange(9)))
            reviews.append((len(reviews), user, at.date(), "abuse" if abuse else "clean", at))
    reviews += [(-1, 1, datetime.date(2026, 3, 2), "unsure", None), (-2, 0, datetime.date(2026, 3, 3), "abuse", None)]
    clicks = spark.createDataFrame(clicks, "offset_id long, event_time timestamp, area string, city_name string, user_id long, ad_id long")
    reviews = spark.createDataFrame(reviews, AD_CLICK_REVIEWS)
    got = {(r.day.day, r.user_id) for r in abuse_scores(clicks, reviews).collect()}
    assert got == {(d, u) for d in range(1, 29) for u in range(30) if (u + d) % 10 == 0}
    changed = reviews.withColumn("verdict", F.when(F.col("day") >= "2026-03-21", "clean").otherwise(F.col("verdict")))
    assert {(r.day.day, r.user_id) for r in abuse_scores(clicks, changed).collect()} == got
    assert abuse_scores(clicks, reviews.where("verdict = 'clean'")).count() == 0


def test_clicks_to_charge_for(spark):
    at = datetime.datetime(2026, 3, 1, 12)
    ms = 1772366400000  # the same time
    lines = [f"{ms},,北京,1,7", f" {ms} ,,北京,1,7", f"{ms + 1000},华北,北京,1,7", f"{ms + 2000},华北,北京,1,8", f"{ms},华北,北京,2,7", f"{ms - 1},华北,北京,2,7", "bad"]
    log = spark.createDataFrame([(k, 0, at, v) for k, v in enumerate(lines)], AD_CLICK_LOG)
    listed = spark.createDataFrame([(2, at + datetime.timedelta(1), "x"), (2, at, None), (5, at, None)], AD_BLACKLIST)
    got = {r.ad_id: (r.clicks, r.retries, r.blocked, r.billable) for r in ads.billable_clicks(log, listed, threshold=3).collect()}
    # User 1 reaches three clicks with offset 2, a retry included, and is blocked after it; user 2 from 12:00 on.
    assert got == {7: (5, 1, 1, 3), 8: (1, 0, 1, 0)}


def test_queue_progress_goes_on_after_a_restart(spark, scratch):
    folder = f"{scratch}/messages-{random.random()}"
    schema = "value binary, partition int, offset long, timestamp timestamp"
    at = datetime.datetime(2026, 3, 1)
    good, bad = "1772366400000,,北京,1,7".encode(), b"cut,off"
    for part, rows in enumerate(([(good, 0, 5, at), (bad, 0, 4, at), (None, 1, 1, at)], [(good, 1, 9, at + datetime.timedelta(1)), (good, 0, 2, at)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in/{part}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        finish(feed_progress_stream(stream, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW))
    now = sinks.read_keyed(spark, f"{folder}/table", "topic_partition int, messages long, rejects long, last_offset long, last_arrival timestamp")
    assert {r.topic_partition: (r.messages, r.rejects, r.last_offset, r.last_arrival.day) for r in now.collect()} == {0: (3, 1, 5, 1), 1: (2, 1, 9, 2)}
