"""Keyword folding against a plain Python count; sketches against exact answers."""

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickmart.operators import audits
from clickmart.plans import ad_jobs, warehouse_jobs
from clickmart.sources.tables import USER_VISIT_ACTION
from tests.conftest import duck_for


def test_keyword_folding_brute_force(spark):
    # Invented search texts: full-width, mixed case, blank, surrounding spaces.
    texts = ["ＵＳＢ－Ｃ　Hub", "usb-c hub", "  USB-C HUB ", "保温杯", "保温杯", "", "   ", None,
             "Yoga Mat",
             "yoga  mat", "ｙｏｇａ ｍａｔ", "x" * 1500]
    rows = [(i, "2026-03-01", 1, "s", 1, "2026-03-01 00:00:00", t, -1, -1, None, None, None, None, 1)
            for i, t in enumerate(texts)]
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = [(r.keyword, r.searches, r.rank) for r in audits.top_search_keywords(actions, 10).collect()]
    counts = Counter()
    for t in texts:
        if t is None:
            continue
        k = unicodedata.normalize("NFKC", t).lower().strip()
        if k:
            counts[k] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(expected)]


def test_top_keywords_whole_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = warehouse_jobs.top_search_keywords(spark, root).collect()
    raw = duck_for(root).sql("SELECT DISTINCT action_id, search_keyword FROM user_visit_action "
                             "WHERE search_keyword IS NOT NULL").fetchall()
    counts = Counter(k for k in (unicodedata.normalize("NFKC", t).lower().strip() for _, t in raw) if k)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.keyword, r.searches) for r in got] == expected


def test_distinct_estimates_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duck_for(root)
    est = {r.page_id: (r.sessions_est, r.users_est)
           for r in warehouse_jobs.approx_distinct_sessions_per_page(spark, root).collect()}
    exact = {p: (s, u) for p, s, u in con.sql(
        "SELECT page_id, count(DISTINCT session_id), count(DISTINCT user_id) FROM user_visit_action "
        "GROUP BY 1").fetchall()}
    assert est.keys() == exact.keys()
    for p, (s, u) in exact.items():
        assert abs(est[p][0] - s) <= 0.05 * s and abs(est[p][1] - u) <= 0.05 * u
    users = {(r.day, r.ad_id): r.users_est for r in ad_jobs.approx_distinct_users_per_ad_day(spark, root).collect()}
    clicks = ad_jobs.parse_ad_clicks(spark, root).withColumn("day", F.to_date("event_time"))
    exact_users = {(r.day, r.ad_id): r.n for r in
                   clicks.groupBy("day", "ad_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert users.keys() == exact_users.keys()
    assert all(abs(users[k] - v) <= 0.05 * v for k, v in exact_users.items())


def test_session_length_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lengths = sorted(n for (n,) in duck_for(root).sql(
        "SELECT count(DISTINCT action_id) FROM user_visit_action GROUP BY session_id").fetchall())
    m = len(lengths)
    for r in warehouse_jobs.approx_session_length_percentiles(spark, root).collect():
        lo = lengths[max(0, int((r.quantile - 0.01) * m) - 1)]
        hi = lengths[min(m - 1, int((r.quantile + 0.01) * m))]
        assert lo <= r.actions <= hi


def test_abuse_model_scores_every_clicking_user(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = ad_jobs.abusive_click_model(spark, root)
    users = ad_jobs.parse_ad_clicks(spark, root).select("user_id").distinct().count()
    assert scored.count() == users
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert scored.where("split = 'test'").count() > 0
