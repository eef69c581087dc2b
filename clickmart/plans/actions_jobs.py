"""Batch jobs over the action log: selection and category reports.

Each job takes a session and the folder holding the tables, loads only the
columns it needs (repeated deliveries removed) and returns a DataFrame.  Jobs
whose reports are stored also write them, then return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import categories as cat
from clickmart.operators import selection as sel
from clickmart.sources.sinks import append_report
from clickmart.sources.tables import USER_VISIT_ACTION, distinct_actions, load_actions, read_table

_ALL = USER_VISIT_ACTION.fieldNames()
_KIND_COLS = ("click_category_id", "order_category_ids", "pay_category_ids")


def filter_action_dates(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Actions whose log day lies in an inclusive date range; both bounds optional."""
    raw = sel.filter_dates(read_table(spark, root, "user_visit_action"), start_date, end_date)
    return distinct_actions(raw, *_ALL)


def filter_action_ages(spark: SparkSession, root: str, min_age=30, max_age=None) -> DataFrame:
    """Actions of users with a profile whose age lies in the inclusive range."""
    actions = load_actions(spark, root, "user_id", "page_id")
    users = read_table(spark, root, "user_info")
    return sel.filter_ages(actions, users, min_age, max_age).select("action_id", "user_id", "page_id")


def actions_with_user_age(spark: SparkSession, root: str) -> DataFrame:
    """Each action with its user's age, one row per distinct profile row."""
    return sel.with_user_age(load_actions(spark, root, "user_id"), read_table(spark, root, "user_info"))


def city_actions(spark: SparkSession, root: str, city_id: int = 14) -> DataFrame:
    """All actions in one city (default 14), each once."""
    raw = sel.city_actions(read_table(spark, root, "user_visit_action"), city_id)
    return distinct_actions(raw, *_ALL)


def category_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per category mention, labelled click, order or pay."""
    return cat.category_events(load_actions(spark, root, *_KIND_COLS))


def category_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per category and kind."""
    return cat.category_action_counts(load_actions(spark, root, *_KIND_COLS))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled click, order and pay counts for every mentioned category."""
    return cat.category_totals(load_actions(spark, root, *_KIND_COLS))


def least_clicked_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n categories with the fewest clicks, ties by category id."""
    return cat.least_clicked_categories(category_totals(spark, root), n)


def category_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Orders per click and payments per order for each category."""
    return cat.category_conversion_rates(category_totals(spark, root))


def daily_category_top10(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The leading categories of each log day."""
    return cat.daily_category_top10(load_actions(spark, root, "date", *_KIND_COLS), n)


def category_totals_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """Category counts broken down by the acting user's occupation."""
    return cat.category_totals_by_profession(load_actions(spark, root, "user_id", *_KIND_COLS),
                                             read_table(spark, root, "user_info"))


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Click, order and payment mentions per product."""
    cols = ("click_product_id", "order_product_ids", "pay_product_ids")
    return cat.product_conversion(load_actions(spark, root, *cols))


def _conditioned_category_counts(spark, root, start_date, end_date, min_age, max_age, professionals=None,
                                 gender=None, city_ids=None) -> DataFrame:
    """Category totals over actions meeting the conditions.

    Actions of other users are dropped before counting, so all that is grouped
    are the categories, however many users there are.
    """
    def raw_filter(raw):
        raw = sel.filter_dates(raw, start_date, end_date)
        return raw.where(F.col("city_id").isin([int(c) for c in city_ids])) if city_ids else raw

    actions = load_actions(spark, root, "user_id", *_KIND_COLS, where=raw_filter)
    eligible = sel.user_conditions(read_table(spark, root, "user_info"), min_age, max_age, professionals, gender)
    if eligible is not None:
        actions = actions.join(eligible, "user_id", "left_semi")
    return cat.category_totals(actions)


def category_top10(spark: SparkSession, root: str, task_id: str = "1", start_date=None, end_date=None,
                   min_age=30, max_age=None) -> DataFrame:
    """The ten leading categories over actions in the date and age ranges."""
    totals = _conditioned_category_counts(spark, root, start_date, end_date, min_age, max_age)
    return (cat.top_categories(totals, 10)
            .select(F.lit(str(task_id)).alias("task_id"), "category_id", "click_count", "order_count", "pay_count"))


def category_top10_report(spark: SparkSession, root: str, task_id: str = "1", start_date=None, end_date=None,
                          min_age=30, max_age=None, table: str = "category_top10") -> DataFrame:
    """Category top-ten report: computed, appended in one commit, read back."""
    return append_report(category_top10(spark, root, task_id, start_date, end_date, min_age, max_age), table)


def category_top10_with_conditions(spark: SparkSession, root: str, task_id: str = "1", start_date=None,
                                   end_date=None, min_age=None, max_age=None, professionals=None, gender=None,
                                   city_ids=None) -> DataFrame:
    """Category top ten restricted by dates, ages, occupations, gender and cities."""
    totals = _conditioned_category_counts(spark, root, start_date, end_date, min_age, max_age, professionals,
                                          gender, city_ids)
    return (cat.top_categories(totals, 10)
            .select(F.lit(str(task_id)).alias("task_id"), "category_id", "click_count", "order_count", "pay_count"))
