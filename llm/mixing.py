"""Sampling documents so that sources, languages and topics get target shares.

The corpus is summed up as tokens per cell of source, language and topic.
Iterative proportional fitting rakes these sums until every margin has its
target share of tokens.  A cell's fitted over actual tokens then gives the
probability with which each of its documents is taken.  The cells stay a table,
so that a corpus may have any number of sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.common import small_side
from llm.common import read_table, stored
from llm.words import blocks, mix, word_hashes

TOPICS = 12
FEATURES = 64
MARGINS = ("source", "lang", "topic")
#: Pairs of language and topic that the driver holds at most.
MOST_SMALL_CELLS = 1_000_000


def _profile(batches):
    """Words of each text, and a unit vector of damped counts of hashed words."""
    for batch in batches:
        for first, last, raw, at in blocks(batch.column(3)):
            words, starts = word_hashes(raw, at)
            size, mixed = np.diff(starts), mix(words)
            place = np.repeat(np.arange(last - first), size) * FEATURES + (mixed % np.uint64(FEATURES)).astype(np.int64)
            sign = np.where(mixed >> np.uint64(63), 1.0, -1.0)
            x = np.bincount(place, sign, (last - first) * FEATURES).reshape(-1, FEATURES)
            x = np.sign(x) * np.log1p(np.abs(x))
            x = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype(np.float32)
            vectors = pa.ListArray.from_arrays(np.arange(last - first + 1, dtype=np.int32) * FEATURES, x.reshape(-1))
            yield pa.record_batch([*(c.slice(first, last - first) for c in batch.columns[:3]), pa.array(size, pa.int64()), vectors],
                                  names=["doc_id", "source", "lang", "tokens", "v"])


def with_topics(docs: DataFrame, topics: int = TOPICS, seed: int = 1) -> DataFrame:
    """(doc_id, source, lang, topic, tokens) of every document.

    Topics are groups of texts with similar words, found by k-means over all
    documents.  Texts without words are in the topic nearest to nothing."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text"))]
    rows = stored(docs.select(columns).mapInArrow(_profile, "doc_id long, source string, lang string, tokens long, v array<float>"), "profiles")
    if rows.isEmpty():
        return rows.select("doc_id", "source", "lang", F.lit("0").alias("topic"), "tokens")
    vectors = rows.withColumn("x", array_to_vector("v"))
    model = KMeans(featuresCol="x", predictionCol="k", k=topics, seed=seed, maxIter=10).fit(vectors.select("x"))
    return model.transform(vectors).select("doc_id", "source", "lang", F.col("k").cast("string").alias("topic"), "tokens")


def _source_factors(cells: pa.RecordBatch, weight: np.ndarray, most: float) -> tuple[np.ndarray, ...]:
    """For each source's cells, given the weight of every (lang, topic): the source,
    the place, the tokens, and the share taken, which meets the source's goal."""
    lists = cells.column(2)
    source = np.repeat(np.arange(len(cells)), lists.value_lengths().to_numpy())
    place, tokens = (lists.flatten().field(k).to_numpy() for k in (0, 1))
    goal, w = cells.column(1).to_numpy(), weight[place]

    def taken(factor: np.ndarray) -> np.ndarray:
        return np.minimum(factor[source] * w, most)

    factor = np.ones(len(cells))
    for _ in range(60):
        held = np.bincount(source, tokens * taken(factor), len(cells))
        step = np.divide(goal, held, out=np.ones_like(goal), where=held > 0)
        factor = np.minimum(factor * step, 1e12)
        if np.abs(step - 1).max(initial=0) < 1e-9:
            break
    return source, place, tokens, taken(factor)


def rake(cells: DataFrame, shares: dict[str, DataFrame], take: float = 1.0, rounds: int = 40, near: float = 1e-3) -> DataFrame:
    """(source, lang, topic, ratio): by how much the tokens of each of the ``cells``
    are to be multiplied, so that ``take`` of all tokens remain and the sums by
    source, lang and topic have the target ``shares`` (a margin's value and share).

    No ratio is above 1 if ``take`` is below 1: where a target asks for more, the
    cell is taken whole and others make up for it as far as they can.  Each round
    fits every source by itself, then the languages and topics of all; fitting
    ends when a round moves at most ``near`` of the tokens.  There may be any
    number of sources; languages and topics are held in the driver."""
    spark = cells.sparkSession
    small = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens"))
    if small.count() > MOST_SMALL_CELLS:
        raise ValueError(f"over {MOST_SMALL_CELLS} pairs of language and topic")
    held = {(r["lang"], r["topic"]): float(r["tokens"] or 0) for r in small.collect()}
    names = [sorted({k[axis] for k in held}) for axis in (0, 1)]
    index = {(lang, topic): i * len(names[1]) + j for i, lang in enumerate(names[0]) for j, topic in enumerate(names[1])}
    room = np.array([held.get(k, 0.0) for k in index]).reshape(len(names[0]), len(names[1]))
    total, most = room.sum() * take, 1.0 if take < 1 else np.inf

    goals = []
    for axis, margin in enumerate(("lang", "topic")):
        given = dict(shares[margin].filter(F.col(margin).isin(names[axis])).select(margin, "share").collect())
        goal = np.array([given.get(n, 0.0) for n in names[axis]]) * (room.sum(1 - axis) > 0)
        goals.append(goal / max(goal.sum(), 1e-300) * total)

    places = spark.createDataFrame([(*k, i) for k, i in index.items()], "lang string, topic string, place int")
    by_source = (cells.filter("tokens > 0").join(F.broadcast(places), ["lang", "topic"]).groupBy("source")
                 .agg(F.collect_list(F.struct("place", F.col("tokens").cast("double").alias("tokens"))).alias("cells"))
                 .join(shares["source"], "source", "left").withColumn("share", F.coalesce("share", F.lit(0.0))))
    by_source = stored(by_source, "sources")
    whole = by_source.agg(F.sum("share")).first()[0] or 1.0
    by_source = by_source.select("source", (F.col("share") / whole * total).alias("goal"), "cells")

    def sums(weight: np.ndarray):
        def run(batches):
            out = np.zeros(len(weight))
            for batch in batches:
                _, place, tokens, taken = _source_factors(batch, weight, most)
                out += np.bincount(place, tokens * taken, len(weight))
            yield pa.record_batch([np.arange(len(weight)), out], names=["place", "tokens"])
        return run

    def ratios(weight: np.ndarray):
        def run(batches):
            for batch in batches:
                source, place, _, taken = _source_factors(batch, weight, most)
                yield pa.record_batch([batch.column(0).take(pa.array(source)), pa.array(place), pa.array(taken)], names=["source", "place", "ratio"])
        return run

    # What is taken of a cell is the product of three factors, one for each margin, but at most all of it.
    factors, before = [np.full(room.shape[0], take), np.ones(room.shape[1])], np.zeros(room.shape)
    for _ in range(rounds):
        now = np.zeros(room.size)
        weight = np.outer(*factors).reshape(-1)
        for r in by_source.mapInArrow(sums(weight), "place long, tokens double").groupBy("place").agg(F.sum("tokens").alias("n")).collect():
            now[r["place"]] = r["n"]
        now = now.reshape(room.shape)
        if np.abs(now - before).sum() <= near * total:
            break
        before = now
        for axis in (0, 1):
            sums_now = now.sum(1 - axis)
            step = np.divide(goals[axis], sums_now, out=np.ones_like(sums_now), where=sums_now > 0)
            # A margin that is taken whole asks for more forever, so factors are bounded.
            factors[axis] = np.clip(factors[axis] * step, 1e-6, 1e6)
            now = np.minimum(now * np.expand_dims(step, 1 - axis), room * most if take < 1 else np.inf)
    found = by_source.mapInArrow(ratios(weight), "source string, place int, ratio double")
    return found.join(F.broadcast(places), "place").select(*MARGINS, "ratio")


def sampling_plan(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, balance: float = 0.7,
                  take: float = 0.5, seed: int = 1) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, probability, sampled) of every document.

    ``targets`` gives the share of tokens per value of source, lang or topic
    (a topic's number as text).  A margin without targets gets its present
    shares to the power ``balance``, which lifts small ones.  Null counts as an
    empty name.  About ``take`` of all tokens are sampled, and no document more
    than once.  Whether a document is sampled depends only on its id, its
    probability and ``seed``; a null id counts as one id.  Repeated rows each
    get a row; texts without words have no tokens to weigh and are taken with
    the probability of their cell, or not at all if it has none.  An empty table
    gives an empty plan."""
    spark = docs.sparkSession
    rows = stored(with_topics(docs, seed=seed), "mix")
    names = [F.coalesce(m, F.lit("")).alias(m) for m in MARGINS]
    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    shares = {}
    for margin in MARGINS:
        given = (targets or {}).get(margin)
        shares[margin] = (spark.createDataFrame(list(given.items()), f"{margin} string, share double") if given
                          else cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(balance)).alias("share")))
    chances = stored(rake(cells, shares, take), "chances").select(*(F.col(m).alias(f"_{m}") for m in MARGINS), F.col("ratio").alias("probability"))
    same = [F.coalesce(F.col(m), F.lit("")) == F.col(f"_{m}") for m in MARGINS]
    return (rows.join(small_side(chances), same, "left").select("doc_id", *MARGINS, "tokens", F.coalesce("probability", F.lit(0.0)).alias("probability"))
            .withColumn("sampled", _draw(seed) < F.col("probability")))


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the row's id."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)


def sampled(docs: DataFrame, **plan) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns (see sampling_plan)."""
    chosen = sampling_plan(docs, **plan).filter("sampled").select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_chosen"]), "left_semi")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling plan of the documents under balanced margins."""
    return sampling_plan(read_table(spark, folder, "documents"))
