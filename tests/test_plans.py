"""Plan shape: pushdown and pruning reach the scan; no Python or Cartesian steps in reports."""

import os

import pytest

from clickmart.plans import actions_jobs, ad_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_date_bounds_reach_the_scan(spark, root):
    text = plan(actions_jobs.filter_action_dates(spark, root, "2026-03-05", "2026-03-06"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-05), LessThanOrEqual(date,2026-03-06)]" \
        in text


def test_report_date_bounds_reach_the_scan_below_the_dedup(spark, root):
    text = plan(actions_jobs.category_top10(spark, root, start_date="2026-03-05"))
    scan = [line for line in text.splitlines() if "user_visit_action" in line and "FileScan" in line][0]
    assert "GreaterThanOrEqual(date,2026-03-05)" in scan


def test_category_report_reads_only_its_columns(spark, root):
    text = plan(actions_jobs.category_top10(spark, root))
    scan = [line for line in text.splitlines() if "user_visit_action" in line and "FileScan" in line][0]
    read = scan.split("FileScan parquet [")[1].split("]")[0]
    columns = {c.split("#")[0] for c in read.split(",")}
    assert columns <= {"action_id", "user_id", "date", "click_category_id", "order_category_ids",
                       "pay_category_ids"}
    assert {"action_id", "click_category_id", "order_category_ids", "pay_category_ids"} <= columns


@pytest.mark.parametrize("job", [
    actions_jobs.category_top10,
     ad_jobs.daily_area_top3_ads,
    ad_jobs.abusive_users])
def test_no_python_or_cartesian_steps(spark, root, job):
    text = plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
