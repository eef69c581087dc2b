"""What one task holds must not grow with the tables."""

import re

import pytest

from clickmart.operators import common
from clickmart.plans import actions_jobs, warehouse_jobs


@pytest.fixture
def log(spark, tmp_path):
    """Made-up actions of 40 users, each delivered twice."""
    rows = spark.range(4000).selectExpr(
        "id AS action_id", "'2024-01-01' AS date", "id % 40 AS user_id", "concat('s', id % 40) AS session_id", "id div 40 % 6 + 1 AS page_id",
        "date_format(timestamp_seconds(1704067200 + id), 'yyyy-MM-dd HH:mm:ss') AS action_time", "id % 5 AS click_category_id")
    rows.union(rows).write.parquet(f"{tmp_path}/user_visit_action.parquet")
    spark.range(40).selectExpr("id AS user_id", "int(30 + id) AS age").write.parquet(f"{tmp_path}/user_info.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [actions_jobs.filter_action_ages, actions_jobs.filter_action_dates])
def test_copies_are_removed_in_more_tasks_where_there_is_more_input(spark, log, monkeypatch, job):
    monkeypatch.setattr(common, "DISTINCT_BYTES", 500)
    kept = job(spark, log)
    assert kept.count() == 4000
    assert kept.rdd.getNumPartitions() > 20


def test_categories_are_counted_without_a_row_for_each_user(spark, log):
    top = actions_jobs.category_top10(spark, log)
    assert not re.search(r"keys=\[user_id#\d+L?, category_id", top._jdf.queryExecution().executedPlan().toString())
    assert sorted(r["click_count"] for r in top.collect()) == [800] * 5


def test_ingested_actions_are_shuffled_once(spark, log, monkeypatch):
    monkeypatch.setattr(warehouse_jobs, "replace_table", lambda rows, *_: rows)
    typed = warehouse_jobs.ingest_user_actions(spark, log)
    assert typed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert typed.count() == 4000
