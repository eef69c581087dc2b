"""Relations that must hold between reports, checked on sf0.01."""

import os

import pytest
from pyspark.sql import functions as F

from clickmart.plans import ad_jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_geo_counts_sum_to_ad_totals(spark, root):
    geo = ad_jobs.daily_area_city_ad_counts(spark, root).groupBy("ad_id").agg(F.sum("click_count").alias("n"))
    totals = ad_jobs.ad_totals(spark, root)
    assert sorted(geo.collect()) == sorted(totals.collect())
