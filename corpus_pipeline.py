"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as a table before the next begins, so a lost executor or a stopped run
costs one stage at most.  All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm.common import read_table, stored
from llm.contamination import without_benchmark
from llm.mixing import sampled
from llm.near_duplicates import one_of_each
from llm.surrogates import replace_personal_data
from llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, taught by the labels, lets pass."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with made-up data in place of personal data."""
    return replace_personal_data(docs, key="corpus")


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more."""
    return sampled(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mixing", sample_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
