"""Near-duplicate texts by fast similarity sketching, banding and exact checks.

A text is its set of distinct five-word shingles.  Every element is thrown into
one of the sketch's bins per round, and rounds go on until each bin is filled,
so also short texts get a full sketch whose agreement concentrates around the
Jaccard similarity.  Bands of bins put similar texts into common buckets.

Links are then confirmed on full sets without forming all pairs of a bucket.
Each bucket is compared with its hub, the member whose other buckets are the
fullest.  Texts that match their hub are settled.  Only the others are compared
with the rest of the hub's family, which is split into blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import id_and_text, read_table, stored
from llm.components import components
from llm.words import blocks, mix, shingle_sets, word_hashes

SHINGLE_WORDS = 5
BINS = 128
BINS_PER_BAND = 4  # 32 bands: of pairs at 0.75, one in 200,000 shares none
BLOCK_SHINGLES = 1_000_000
FILTER_BITS = 1 << 27


def sketch(sets: np.ndarray, starts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches of many sets, one row each.  An empty set's bins
    keep the largest value."""
    texts = len(starts) - 1
    out = np.full(texts * bins, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(starts))
    for turn in range(2 * bins):
        if not len(sets):
            break
        hashed = mix(sets + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        at = (hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
        value = np.uint64(turn << 55) | (mix(hashed) >> np.uint64(9))
        np.minimum.at(out, owner * bins + np.asarray(at, np.int64), value)
        if turn >= bins or len(sets) > 2 * bins or turn % 8 == 7:
            open_ = (out.reshape(texts, bins) == np.iinfo(np.uint64).max).any(1)[owner]
            sets, owner = sets[open_], owner[open_]
    return out.reshape(texts, bins)


def _shingles(texts: pa.Array):
    for first, last, raw, at in blocks(texts):
        yield first, last, *shingle_sets(*word_hashes(raw, at), SHINGLE_WORDS)


def _profiles(batches):
    """Per text: its number of shingles, a 128-bit sum that names the set, its bands."""
    for b in batches:
        for first, last, sets, starts in _shingles(b.column(1)):
            total = [np.concatenate([[0], np.cumsum(mix(sets ^ np.uint64(s)), dtype=np.uint64)]).astype(np.uint64) for s in (1, 2)]
            names = [(t[starts[1:]] - t[starts[:-1]]).view(np.int64) for t in total]
            rows = sketch(sets, starts).reshape(last - first, -1, BINS_PER_BAND)
            bands = np.arange(1, rows.shape[1] + 1, dtype=np.uint64)[None, :]
            for k in range(BINS_PER_BAND):
                bands = mix(bands + rows[:, :, k])
            flat = pa.array(bands.reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * rows.shape[1]), flat)
            yield pa.record_batch([b.column(0).slice(first, last - first), pa.array(np.diff(starts)), *map(pa.array, names), lists],
                                  names=["doc_id", "n", "name1", "name2", "bands"])


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with a hash of every id set; its size is fixed."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    found = ids.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(doc_id), {FILTER_BITS}) & 63 AS INT))")).alias("bits")).toArrow()
    marks = np.zeros(FILTER_BITS // 64, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, and of few others.  The bitmap
    keeps most other texts from being cut up, and no text is shuffled."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(ids))

    def run(batches):
        for b in batches:
            place = b.column(2).to_numpy()
            hit = marks.value[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)
            b = b.filter(pa.array(hit.astype(bool)))
            for first, last, sets, starts in _shingles(b.column(1)):
                data = [sets[starts[k]:starts[k + 1]].tobytes() for k in range(last - first)]
                yield pa.record_batch([b.column(0).slice(first, last - first), pa.array(data, pa.binary())], names=["doc_id", "shingles"])

    return (id_and_text(docs).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)))
            .mapInArrow(run, "doc_id long, shingles binary"))


class _Groups:
    """Union-find over the texts of one block; a group's root is its first member."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.up[max(x, y)] = min(x, y)


def _compare(percent: int):
    """Compare the texts of one block: the hub with all, then whatever isn't
    settled with all.  Returns each text with the smallest it is linked to, and
    whether it is settled, that is linked with the hub."""
    def run(table: pa.Table) -> pa.Table:
        hub = table["hub"][0].as_py()
        table = table.sort_by([("visits", "ascending"), ("doc_id", "ascending")])
        ids, visits = table["doc_id"].to_numpy(), table["visits"].to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, known = np.unique(np.concatenate(sets), return_inverse=True)
        mark, groups = np.zeros(int(known.max()) + 1, np.int64), _Groups(len(ids))
        centre = int(np.flatnonzero(ids == hub)[0])

        def links(x: int) -> np.ndarray:
            own = known[starts[x]:starts[x + 1]]
            mark[own] = 1
            shared = np.add.reduceat(mark[known], starts[:-1])
            mark[own] = 0
            return np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared))

        # Visitors were compared with the hub and their own block before.
        first = np.flatnonzero(visits) if visits.any() else [centre]
        for x in first:
            for y in links(int(x)):
                groups.join(int(x), int(y))
        if not visits.any():
            settled = {groups.root(centre)}
            for x in range(len(ids)):
                if groups.root(x) not in settled:
                    for y in links(x):
                        groups.join(x, int(y))
                    settled = {groups.root(centre)}
        roots = np.array([groups.root(x) for x in range(len(ids))])
        return pa.table({"hub": pa.array(np.full(len(ids), hub)), "a": ids, "b": ids[roots],
                         "settled": pa.array(roots == groups.root(centre))})

    return run


def _links(docs: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all different sets of at least ``percent`` similarity."""
    first = profile.filter("n > 0").groupBy("name1", "name2", "n").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    buckets = profile.join(first, "doc_id", "left_semi").select("doc_id", "n", F.explode("bands").alias("bucket"))
    full = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(buckets.join(full, "bucket"), "buckets")
    weight = buckets.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = (buckets.join(weight, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("h")).select("bucket", (-F.col("h.id")).alias("hub")))
    family = stored(buckets.join(hubs, "bucket").select("hub", "doc_id", "n").distinct(), "families")
    cut = family.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    family = family.join(cut, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    centres = cut.select("hub", F.col("hub").alias("doc_id"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    places = (family.filter("hub <> doc_id").select("hub", "doc_id", "blocks", "block").union(centres)
              .withColumn("visits", F.lit(False)))
    sets = stored(_sets_of(docs, family.select("doc_id")), "sets")

    def compared(where: DataFrame, *keys: str) -> DataFrame:
        return (where.join(sets, "doc_id").groupBy("hub", "block", *keys)
                .applyInArrow(_compare(percent), "hub long, a long, b long, settled boolean"))

    found = stored(compared(places), "links")
    # In a family of several blocks, a text linked with the hub in none visits the others.
    wide = places.filter("blocks > 1")
    loose = found.groupBy("hub", F.col("a").alias("doc_id")).agg(F.max("settled").alias("settled")).filter("not settled").drop("settled")
    visitors = (family.filter("blocks > 1").join(loose, ["hub", "doc_id"])
                .select("hub", "doc_id", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to"), "block")
                .filter("to <> block").select("hub", "doc_id", "blocks", F.col("to").alias("block"), F.lit(True).alias("visits"),
                                              F.pmod(F.xxhash64("doc_id"), "blocks").alias("party")))
    if visitors.isEmpty():
        return found.select("a", "b")
    hosts = wide.join(visitors.select("hub", "block", "party").distinct(), ["hub", "block"]).select(*visitors.columns)
    return found.select("a", "b").union(compared(hosts.union(visitors), "party").select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Texts are linked when ``percent`` of their joint shingles are common, and a
    component is named by the smallest doc_id that links reach.  A text of fewer
    than five words is one shingle; one without words, or null, has none and
    stands alone.  Rows that repeat a doc_id each get a row; a null doc_id stays
    null and links nothing."""
    profile = stored(id_and_text(docs).mapInArrow(_profiles, "doc_id long, n long, name1 long, name2 long, bands array<long>"), "profiles")
    keyed = profile.filter("doc_id is not null")
    names = keyed.filter("n > 0").groupBy("name1", "name2", "n").agg(F.min("doc_id").alias("first"))
    found = components(_links(docs.filter("doc_id is not null"), keyed, percent))
    names = names.join(found, F.col("first") == F.col("node"), "left").select(
        "name1", "name2", "n", F.coalesce("component", "first").alias("component"))
    return profile.select("doc_id", "n", "name1", "name2").join(names, ["name1", "name2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without near-duplicates: of each group the text with the smallest
    doc_id stays, and one row of it.  Rows with a null doc_id all stay."""
    found = stored(near_duplicates(docs, percent), "groups")
    counts = found.groupBy("doc_id").agg(F.count("*").alias("n")).filter("doc_id is not null and n > 1")
    kept = docs.join(found.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if counts.isEmpty():
        return kept
    return kept.filter("doc_id is null").union(kept.filter("doc_id is not null").dropDuplicates(["doc_id"]))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
