"""Hand-worked answers for ties, first-match precedence, detours, unknown keys and remarks."""

import pytest

from clickmart.plans import actions_jobs
from tests.golden import write_tables


@pytest.fixture(scope="module")
def root(spark, scratch):
    folder = f"{scratch}/golden_batch"
    write_tables(spark, folder)
    return folder


def test_inclusive_date_bounds(spark, root):
    got = actions_jobs.filter_action_dates(spark, root, "2019-03-21", "2019-03-21")
    assert sorted(r.action_id for r in got.collect()) == [7, 8, 9]


def test_age_bound_drops_unknown_users(spark, root):
    got = actions_jobs.filter_action_ages(spark, root, min_age=30)
    assert sorted(r.action_id for r in got.collect()) == [4, 5, 6, 7, 8, 9]


def test_category_top10_precedence_and_ties(spark, root):
    got = actions_jobs.category_top10(spark, root, task_id="t", min_age=None).collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in got] == [
        (1, 5, 0, 0), (3, 2, 3, 0), (2, 2, 1, 1), (5, 0, 0, 1)]
    assert {r.task_id for r in got} == {"t"}
