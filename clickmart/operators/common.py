"""Join and ranking building blocks shared by the reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.formatting import SHARE_PATTERN, percent

# Largest estimated size of a dimension a report broadcasts: the city table
# is a few kilobytes, so this leaves a wide margin while keeping every
# executor's copy small.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; runs no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if its estimated size is at most ``max_bytes``.

    A larger table is returned unmarked and joined by shuffle, where adaptive
    execution can still broadcast it from its measured size.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


# Estimated input bytes whose rows one task compares to find copies; in memory
# they take up to fifty times as much.  Beyond FEW_PARTS parts, a shuffle first
# sorts its rows in memory, so there are more only where each part gets LARGE_BYTES.
DISTINCT_BYTES = 4 * 1024 * 1024
FEW_PARTS = 200
LARGE_BYTES = 32 * 1024 * 1024


def distinct_rows(df: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows of ``df``, dealt to tasks by ``keys``.

    The number of tasks follows the input's size, so what one task holds in
    memory doesn't.  Later steps that group by the same keys need no shuffle.
    """
    size = estimated_bytes(df)
    if size >= 1 << 60:  # not known
        return df.distinct()
    parts = max(min(math.ceil(size / DISTINCT_BYTES), FEW_PARTS), math.ceil(size / LARGE_BYTES))
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys).distinct()


def rank_desc(df: DataFrame, groups: list[str], value: str, name: str = "rank",
              max_rank: int | None = None) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending within ``groups``, ties sharing a rank.

    A row's rank is one plus the number of rows in its group with a strictly
    larger value.  It is computed from a histogram of values per group, so a
    group with millions of rows (a sales area) is never sorted in one task:
    the histogram has one row per distinct value, and joining it back on
    (group, value) is an equi-join the planner can broadcast or split.
    ``max_rank`` keeps only rows ranked at or above it.
    """
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.partitionBy(*groups).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*groups, value,
                       (F.coalesce(F.sum("_ties").over(above), F.lit(0)) + 1).cast("int").alias(name))
    if max_rank is not None:
        hist = hist.where(F.col(name) <= max_rank)
    return df.join(hist, [*groups, value])


def share_remark(counts: DataFrame, keys: list[str], item: str, count: str, top: int = 2,
                 other: str = "其他", pattern: str = SHARE_PATTERN) -> DataFrame:
    """Per ``keys`` group: its total and a remark on the items with the largest shares.

    ``counts`` holds one count per (keys, item).  The remark lists the ``top``
    items (ties by item ascending) as ``item:pct``, then ``other:pct`` for the
    rest, always present, joined by ", "; pct is the share of the group's
    total.  Only the ``top`` leaders of each group are gathered into a list,
    so no group is collected whole.
    """
    totals = counts.groupBy(*keys).agg(F.sum(count).alias("total"))
    order = Window.partitionBy(*keys).orderBy(F.desc(count), F.asc(item))
    leaders = (counts.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= top)
               .groupBy(*keys)
               .agg(F.sort_array(F.collect_list(F.struct("_pos", F.col(item).alias("i"),
                                                         F.col(count).alias("n")))).alias("_lead")))
    total = F.col("total")
    named = F.transform("_lead", lambda c: F.concat(c["i"], F.lit(":"), percent(c["n"] / total, pattern)))
    rest = total - F.aggregate("_lead", F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    remainder = F.concat(F.lit(other + ":"), percent(rest / total, pattern))
    return (totals.join(leaders, keys)
            .select(*keys, "total", F.array_join(F.concat(named, F.array(remainder)), ", ").alias("remark")))
