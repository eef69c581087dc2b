"""Nearest neighbours by largest inner product, from pruned directed graphs.

Vectors are dealt into shards with others of about their length, since one very
long vector would leave the rest of its shard indistinguishable.  In a shard, a greedy search from a fixed start
proposes neighbours for each new vector, and pruning with a relaxed distance
keeps edges that lead in different directions.  A query runs a beam search in
every shard; the best of all shards are its neighbours.  One more coordinate
gives the vectors of a shard equal length, so that nearest in the graph means
largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import read_table, stored

SHARD_ROWS = 8192
QUERY_BLOCK = 4096
DEGREE = 40
BUILD_BEAM = 96
SEARCH_BEAM = 256
#: An edge is dropped if a kept one ends this many times nearer to its target.
RELAX = 1.2
EXPAND = 8


class Graph:
    """A search graph over the distinct rows of ``x``."""

    def __init__(self, x: np.ndarray, edges: np.ndarray | None = None, seed: int = 5):
        norms = np.einsum("ij,ij->i", x, x)
        self.x = np.ascontiguousarray(np.column_stack([x, np.sqrt(np.maximum(norms.max() - norms, 0))]) / np.sqrt(norms.max()), np.float32)
        self.edges = edges
        if edges is not None:
            return
        n = len(x)
        self.edges = np.full((n, DEGREE), -1, np.int32)
        order = np.random.default_rng(seed).permutation(n)
        order[[0, np.flatnonzero(order == 0)[0]]] = order[[np.flatnonzero(order == 0)[0], 0]]  # row 0 is where searches start
        done = 1
        while done < n:
            batch = order[done:done + min(512, done)]
            near, _ = self.search(self.x[batch], BUILD_BEAM)
            self.edges[batch] = self._prune(batch, near)
            self._link_back(batch)
            done += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best rows met by a beam search for each query (-1: fewer), and their similarity."""
        q, n = len(queries), len(self.x)
        ids, sims = np.full((q, beam), -1, np.int32), np.full((q, beam), -np.inf, np.float32)
        ids[:, 0], sims[:, 0] = 0, queries @ self.x[0]
        open_, seen = np.zeros((q, beam), bool), np.zeros((q, n), bool)
        open_[:, 0], seen[:, 0] = True, True
        live = np.arange(q)
        width = min(EXPAND, beam)
        while len(live := live[open_[live].any(1)]):
            rank = np.where(open_[live], sims[live], -np.inf)
            pick = np.argpartition(-rank, width - 1, 1)[:, :width]
            chosen = np.take_along_axis(ids[live], pick, 1)
            chosen[~np.take_along_axis(open_[live], pick, 1)] = -1
            open_[live[:, None], pick] = False
            found = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(len(live), -1)
            found.sort(1)
            fresh = found >= 0
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            fresh &= ~seen[live[:, None], found]
            row, _ = np.nonzero(fresh)
            new = found[fresh]
            seen[live[row], new] = True
            value = np.full(found.shape, -np.inf, np.float32)
            value[fresh] = np.einsum("ij,ij->i", self.x[new], queries[live[row]])
            all_ids, all_sims = np.hstack([ids[live], np.where(fresh, found, -1)]), np.hstack([sims[live], value])
            all_open = np.hstack([open_[live], fresh])
            best = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            ids[live], sims[live] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            open_[live] = np.take_along_axis(all_open, best, 1)
        return ids, sims

    def _prune(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to DEGREE of the candidates ``near`` of each row, nearest first, without
        those much nearer to one already kept."""
        out = np.full((len(rows), DEGREE), -1, np.int32)
        x = self.x[near]
        own = 1 - np.einsum("bcd,bd->bc", x, self.x[rows])
        own[(near < 0) | (near == rows[:, None])] = np.inf
        between = 1 - x @ x.transpose(0, 2, 1)
        at = np.arange(len(rows))
        for k in range(DEGREE):
            best = own.argmin(1)
            good = np.isfinite(own[at, best])
            if not good.any():
                break
            out[good, k] = near[at, best][good]
            own[RELAX ** 2 * between[at, best] <= own] = np.inf
            own[at, best] = np.inf
        return out

    def _link_back(self, batch: np.ndarray) -> None:
        """Add the reverse of the batch's edges, pruning rows that get too many."""
        source = np.repeat(batch, DEGREE)
        target = self.edges[batch].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rows, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        for start in range(0, int(counts.max(initial=0)), DEGREE):
            now = (place >= start) & (place < start + DEGREE)
            some = np.unique(target[now])
            more = np.full((len(some), DEGREE), -1, np.int32)
            more[np.searchsorted(some, target[now]), place[now] - start] = source[now]
            for k in range(0, len(some), 1024):
                part = some[k:k + 1024]
                self.edges[part] = self._prune(part, np.hstack([self.edges[part], more[k:k + 1024]]))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.flatten() if not isinstance(flat, pa.ChunkedArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    x, ids = _matrix(table["v"]), table["vec_id"].to_numpy()
    distinct, place = np.unique(x, axis=0, return_inverse=True)
    edges = Graph(distinct).edges
    return pa.table({"dim": table["dim"][:1], "shard": table["shard"][:1], "ids": [ids.tobytes()], "x": [distinct.tobytes()],
                     "place": [place.reshape(-1).astype(np.int64).tobytes()], "edges": [edges.tobytes()]})


def _search(count: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(index) and len(queries):
            ids, place = (np.frombuffer(index[c][0].as_py(), np.int64) for c in ("ids", "place"))
            x = np.frombuffer(index["x"][0].as_py(), float).reshape(-1, index["dim"][0].as_py())
            graph = Graph(x, np.frombuffer(index["edges"][0].as_py(), np.int32).reshape(-1, DEGREE))
            members = np.argsort(place, kind="stable")  # rows of each distinct vector, by id
            first = np.searchsorted(place[members], np.arange(len(x) + 1))
            wanted, q = queries["vec_id"].to_numpy(), _matrix(queries["v"])
            for k in range(0, len(q), 256):
                part = np.column_stack([q[k:k + 256], np.zeros(len(q[k:k + 256]))]).astype(np.float32)
                for own, vector, near in zip(wanted[k:], q[k:k + 256], graph.search(part, SEARCH_BEAM)[0], strict=False):
                    near = near[near >= 0]
                    score = (x[near] * vector).sum(1)
                    rows = [members[first[j]:min(first[j + 1], first[j] + count + 1)] for j in near]
                    found, score = ids[np.concatenate(rows)], np.repeat(score, [len(r) for r in rows])
                    found, score = found[found != own], score[found != own]
                    best = np.lexsort([found, -score])[:count]
                    for column, values in zip(out, (np.full(len(best), own), found[best], score[best]), strict=True):
                        column.append(values)
        kinds = (np.int64, np.int64, float)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate([np.zeros(0, t), *c]).astype(t) for c, t in zip(out, kinds, strict=True)), strict=True)))

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows of ``vectors`` with the
    largest inner product with each row of ``queries`` (both vec_id, embedding).

    A query's own id is no candidate; ties go to the smaller id.  Rows whose
    vector is null, zero, or holds a null or non-finite value take no part.
    Vectors are only compared with others of their length."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.filter(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"), F.size(v).alias("dim"))

    def pieces(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    vectors, queries = usable(vectors), usable(queries)
    shards, parts = pieces(vectors, SHARD_ROWS), pieces(queries, QUERY_BLOCK)
    # Lengths within a shard differ by a factor of two at most; the powers of two are from about -1100 to 1100.
    power = F.round(F.log2(F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))).cast("int")
    power = F.coalesce(F.least(F.greatest(power, F.lit(-1100)), F.lit(1100)), F.lit(0))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int") * 2201 + power + 1100
    index = stored(vectors.withColumn("shard", shard).groupBy("dim", "shard")
                   .applyInArrow(_build, "dim int, shard int, ids binary, x binary, place binary, edges binary"), "graphs")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ("dim", "shard", "part")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int"))
    places = index.select(F.col("dim").alias("of"), F.col("shard").alias("shard"))  # one row for thousands of vectors
    queries = queries.join(F.broadcast(places), F.col("dim") == F.col("of")).drop("of")
    index = index.withColumn("part", each(parts))
    found = (index.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInArrow(_search(count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
