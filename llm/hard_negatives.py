"""Hard negatives for contrastive training: rows of another label that score
almost as high as an anchor's true neighbours.

Both searches, for an anchor's positives and for its negatives, are joins with
a threshold on the inner product.  A part of the vectors is indexed by blocks
of dimensions.  Trailing blocks in which a row is too short to reach the
threshold are left out of the lists; scores grow block by block, rows and pairs
that can't reach it any more are dropped, and the few that remain get the
blocks left out.  The threshold starts high and falls for those anchors that
have too few results yet.  So results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.common import stored

SHARD_ROWS = 16_384
QUERY_BLOCK = 2_048
BLOCK = 8
#: Components are cut to this size, so that scores of up to 127 dimensions fit 64 bits.
LIMIT = 1 << 28
#: Share of a bound that rounding may cost.
SLACK = 1e-5


class BlockIndex:
    """Vectors indexed for scores of at least ``least`` with queries of length 1."""

    def __init__(self, x: np.ndarray, least: float):
        self.starts = np.arange(0, x.shape[1], BLOCK)
        self.tail = tails(x, self.starts)
        listed = (self.tail[:, :-1] * (1 + SLACK) >= least).sum(1)
        self.rows = np.argsort(-listed, kind="stable")  # each list is then a run from the first row
        self.x, self.tail, self.listed = x[self.rows], self.tail[self.rows], listed[self.rows]

    def pairs(self, q: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) wherever a score reaches the query's ``least``."""
        x, rows, listed, tail = self.x, self.rows, self.listed, self.tail
        own = tails(q, self.starts) * (1 + SLACK)
        sums = np.zeros((len(q), len(x)), x.dtype)
        for b, start in enumerate(self.starts):
            n = int(np.searchsorted(-listed, -b, "left"))
            if not n:
                break
            sums[:, :n] += q[:, start:start + BLOCK] @ x[:n, start:start + BLOCK].T
            if 2 * b == len(self.starts):
                open_ = (sums + own[:, np.minimum(listed, b + 1)] * tail[np.arange(len(x)), np.minimum(listed, b + 1)] >= least[:, None]).any(0)
                if 2 * open_.sum() < len(x):
                    x, rows, listed, tail, sums = x[open_], rows[open_], listed[open_], tail[open_], sums[:, open_]
        rest = own[:, listed] * tail[np.arange(len(x)), listed]
        a, b = np.nonzero(sums + rest >= least[:, None])
        score = sums[a, b]
        for k in np.unique(listed[b]):
            if k < len(self.starts):
                part = np.flatnonzero(listed[b] == k)
                for some in np.array_split(part, len(part) // 65_536 + 1):
                    score[some] += np.einsum("ij,ij->i", q[a[some], self.starts[k]:], x[b[some], self.starts[k]:])
        good = score >= least[a]
        return a[good], rows[b[good]], score[good].astype(np.int64)


def tails(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The length of each row from each block on, and 0 after the last."""
    squares = np.add.reduceat(x.astype(float) ** 2, starts, 1) if len(x) else np.zeros((0, len(starts)))
    return np.sqrt(np.column_stack([squares[:, ::-1].cumsum(1)[:, ::-1], np.zeros(len(x))]))


def falling_search(x: np.ndarray, q: np.ndarray, start: np.ndarray, floor: np.ndarray, results: Callable) -> list:
    """Lower each query's threshold from ``start`` to ``floor`` until it has enough.

    ``results(queries, query, row, score)`` takes the numbers of the queries
    searched and all pairs found, and returns which queries are done and what
    to keep of them."""
    lengths = np.sqrt((q.astype(float) ** 2).sum(1))
    live, least, kept = np.arange(len(q)), np.maximum(start, floor).astype(float), []
    for fall in (0.7, 0.5, 0.0, 0.0):
        if not len(live):
            break
        index = BlockIndex(x, float((least[live] / np.maximum(lengths[live], 1e-9)).min()))
        again = []
        for part in np.array_split(live, len(live) // 512 + 1):
            a, rows, score = index.pairs(q[part], least[part])
            done, keep = results(part, part[a], rows, score)
            done |= least[part] <= floor[part]
            kept.append(tuple(c[np.isin(keep[0], part[done])] for c in keep))
            again.append(part[~done])
        live = np.concatenate(again)
        least = floor + fall * (least - floor)
    return kept


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by smaller id."""
    order = np.lexsort([ids, -score, group])
    sorted_ = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_, sorted_) < count]


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def _exact_type(x: np.ndarray, q: np.ndarray) -> type:
    """The fastest type in which every sum of an inner product is exact."""
    size = np.sqrt((x.astype(float) ** 2).sum(1).max() * (q.astype(float) ** 2).sum(1).max())
    return np.float32 if size < 2 ** 23 else float if size < 2 ** 52 else np.int64


class Shard:
    """The vectors and queries that meet in one task."""

    def __init__(self, rows: pa.Table, queries: pa.Table):
        dim = rows["dim"][0].as_py()
        x, q = _matrix(rows["v"], dim), _matrix(queries["v"], dim)
        kind = _exact_type(x, q)
        self.x, self.q = x.astype(kind), q.astype(kind)
        self.label, self.anchor_label = rows["label"].to_numpy(), queries["label"].to_numpy()
        ids = rows["ids"].combine_chunks()
        self.ids, self.first = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])

    def sampled_start(self, same: bool, most: np.ndarray) -> np.ndarray:
        """A threshold that some row surely reaches: the best score below ``most`` among every few rows."""
        some = slice(None, None, len(self.x) // 256 + 1)
        score = (self.q @ self.x[some].T).astype(float)
        score[((self.anchor_label[:, None] == self.label[some]) != same) | (score > most[:, None])] = -np.inf
        return score.max(1, initial=-np.inf)

    def with_ids(self, query: np.ndarray, row: np.ndarray, score: np.ndarray, same: bool) -> tuple:
        """Pairs of the same (or another) label, once for each id of the row's vector."""
        good = (self.anchor_label[query] == self.label[row]) == same
        query, row, score = query[good], row[good], score[good]
        many = self.first[row + 1] - self.first[row]
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.first[row], many)
        return np.repeat(query, many), self.ids[place], np.repeat(score, many)


def _columns(kept: list, names: list[str]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *(part[k] for part in kept)]) for k, name in enumerate(names)})


def _positives(count: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "positive_id", "positive_score"]
        if not len(rows) or not len(queries):
            return _columns([], names)
        shard, key, own = Shard(rows, queries), queries["query"].to_numpy(), queries["anchor_id"].to_numpy()

        def results(part, query, row, score):
            query, ids, score = shard.with_ids(query, row, score, True)
            other = ids != own[query]
            query, ids, score = query[other], ids[other], score[other]
            best = first_of_each(query, score, ids, count)
            return np.isin(part, query[best]) & (np.bincount(query[best], minlength=len(own))[part] >= count), (query[best], ids[best], score[best])

        kept = falling_search(shard.x, shard.q, shard.sampled_start(True, np.full(len(own), np.inf)), np.zeros(len(own)), results)
        return _columns([(key[q], i, s) for q, i, s in kept], names)

    return run


def _negatives(count: int, low: int, high: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query", "place", "negative_id", "negative_score"]
        if not len(rows) or not len(queries):
            return _columns([], names)
        shard, key = Shard(rows, queries), queries["query"].to_numpy()
        lists = queries["scores"].to_pylist()
        width = max(map(len, lists))
        positive = np.array([p + [-1] * (width - len(p)) for p in lists])  # highest first; -1: no such positive
        last = np.array([p[-1] for p in lists])
        least, most = -(-low * last // 100), high * last // 100

        def results(part, query, row, score):
            query, ids, score = shard.with_ids(query, row, score, False)
            done, keep = np.ones(len(part), bool), []
            for place in range(width):
                p = positive[query, place]
                inside = np.flatnonzero((p >= 0) & (low * p <= 100 * score) & (100 * score <= high * p))
                best = inside[first_of_each(query[inside], score[inside], ids[inside], count)]
                done &= (np.bincount(query[best], minlength=len(key))[part] >= count) | (positive[part, place] < 0)
                keep.append((query[best], np.full(len(best), place), ids[best], score[best]))
            return done, tuple(np.concatenate(c) for c in zip(*keep, strict=True))

        kept = falling_search(shard.x, shard.q, shard.sampled_start(False, most), least.astype(float), results)
        return _columns([(key[q], *rest) for q, *rest in kept], names)

    return run


def _whole(scale: int) -> Column:
    """The components as whole numbers: floor(scale * x), within LIMIT."""
    return F.transform(F.col("embedding").cast("array<double>"),
                       lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x * scale))).cast("long"))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds vec_id, label and embedding; ``anchor`` marks the anchors
    among them.  Scores are inner products of the vectors in whole steps of
    1/``scale``; of equal scores the smaller id comes first.  An anchor's
    positives are its best rows of the same label.  For each, the first
    ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive are returned.

    Rows take no part if their id, label or vector is null or a component is
    null, infinite or not a number.  Vectors are only compared with others of
    their length.  A repeated row counts once; rows that share an id but differ
    are different rows, though none is a positive of another.  Further columns
    are ignored.  Without anchors, or with one label only, the result is empty."""
    v = F.col("embedding").cast("array<double>")
    usable = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                             & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), _whole(scale).alias("v"),
                      F.size("embedding").alias("dim"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
              .filter("dim > 0").distinct())
    usable = stored(usable, "vectors")
    # Of equal vectors with one label, only the smallest ids can be among the first results.
    copies = Window.partitionBy("label", "v").orderBy("vec_id")
    rows = (usable.withColumn("k", F.row_number().over(copies)).filter(F.col("k") <= max(positives + 1, negatives))
            .groupBy("dim", "label", "v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    rows = stored(rows, "distinct_vectors")
    total = rows.count()
    shards = max(1, -(-total // SHARD_ROWS))
    # Labels too large for one shard, of which there are at most ``shards``, are dealt over several.
    large = F.broadcast(rows.groupBy("dim", "label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("pieces")).filter("pieces > 1"))
    pieces = F.coalesce("pieces", F.lit(1))

    def shard(piece: Column) -> Column:
        return F.pmod(F.xxhash64("dim", "label", piece), F.lit(shards)).cast("int").alias("shard")

    dealt = stored(rows.join(large, ["dim", "label"], "left").select(*rows.columns, shard(F.pmod(F.xxhash64("v"), pieces))), "shards")
    query = F.xxhash64("vec_id", "label", "v").alias("query")
    anchors = stored(usable.filter("anchor").select(query, F.col("vec_id").alias("anchor_id"), "label", "v", "dim"), "anchors")
    parts = max(1, -(-anchors.count() // QUERY_BLOCK))
    part = F.pmod(F.xxhash64("query", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    keys = ("dim", "shard", "part")
    blocks = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy(*keys)

    near = (anchors.join(large, ["dim", "label"], "left").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
            .select(*anchors.columns, shard(F.col("piece")), part).dropDuplicates(["query", "shard"]))
    found = near.groupBy(*keys).cogroup(blocks).applyInArrow(_swapped(_positives(positives)), "query long, positive_id long, positive_score long")
    best = Window.partitionBy("query").orderBy(F.desc("positive_score"), "positive_id")
    found = stored(found.withColumn("place", F.row_number().over(best) - 1).filter(F.col("place") < positives), "positives")

    lists = found.groupBy("query").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    every = (anchors.join(lists, "query").select(*anchors.columns, "scores", part)
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    wrong = every.groupBy(*keys).cogroup(blocks).applyInArrow(_swapped(_negatives(negatives, low, high)),
                                                              "query long, place long, negative_id long, negative_score long")
    hardest = Window.partitionBy("query", "place").orderBy(F.desc("negative_score"), "negative_id")
    wrong = wrong.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
    return (wrong.join(found, ["query", "place"]).join(anchors.select("query", "anchor_id"), "query")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _swapped(run: Callable) -> Callable:
    return lambda queries, rows: run(rows, queries)
