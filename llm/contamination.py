"""Benchmark passages in training documents, also with small edits.

An item that may hold k edits is split into k + 1 pieces, of which one must
then occur unchanged.  An Aho-Corasick automaton finds such pieces.  Each hit
is verified outwards with Myers' bit-parallel edit distance: first the piece
with its neighbour and one edit, then twice as many pieces, up to the whole
item, so a chance hit costs little and no true match is lost.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import id_and_text, read_table

#: Edits allowed per character of an item.
EDIT_RATE = 0.1
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def edit_search(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and
    where the first such part ends (Myers' algorithm; Python's integers hold a
    pattern of any length)."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, c in enumerate(text):
        same = where.get(c, 0)
        x = same | down
        across = (((x & up) + up) ^ up) | x
        more, less = down | ~(across | up) & full, up & across
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(x | more) & full, more & x
        if distance < best:
            best, end = distance, at + 1
    return best, end


class PassageFinder:
    """Finds items (id, text) in texts.  Items without any letter are skipped."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float = EDIT_RATE):
        self.items, self.edit_rate, self.automaton = [(k, t) for k, t in items if t], edit_rate, None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def _build(self) -> None:
        pieces: dict[str, list] = {}
        self.cuts = []
        for i, (_, text) in enumerate(self.items):
            n = int(len(text) * self.edit_rate) + 1
            self.cuts.append([k * len(text) // n for k in range(n + 1)])
            for k in range(n):
                pieces.setdefault(text[self.cuts[i][k]:self.cuts[i][k + 1]], []).append((i, k))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        if pieces:
            self.automaton.make_automaton()

    def _verify(self, i: int, k: int, end: int, text: str) -> tuple[int, int, int] | None:
        """(distance, start, end) of item i around a hit of its piece k."""
        item, cuts = self.items[i][1], self.cuts[i]
        begin = end - (cuts[k + 1] - cuts[k]) - cuts[k]
        if begin >= 0 and text.startswith(item, begin):
            return 0, begin, begin + len(item)
        path, low, high = [], 0, len(cuts) - 1
        while high - low > 1:  # halves that hold piece k, from the whole item down
            path.append((low, high))
            middle = (low + high) // 2
            low, high = (low, middle) if k < middle else (middle, high)
        if not path:
            return 0, begin, begin + len(item)
        for low, high in reversed(path):
            edits = high - low - 1
            first = max(0, begin + cuts[low] - edits)
            distance, stop = edit_search(item[cuts[low]:cuts[high]], text[first:begin + cuts[high] + edits])
            if distance > edits:
                return None
        return distance, max(0, first + stop - len(item)), first + stop

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of the best match of each item in the
        normalised text; the start is exact when the distance is 0."""
        if self.automaton is None:
            self._build()
        if not self.items:
            return []
        found: dict[int, tuple[int, int, int]] = {}
        for last, uses in self.automaton.iter(text):
            for i, k in uses:
                if i in found and (found[i][0] == 0 or last < found[i][2]):
                    continue
                hit = self._verify(i, k, last + 1, text)
                if hit and (i not in found or hit < found[i]):
                    found[i] = hit
        return [(self.items[i][0], *hit) for i, hit in sorted(found.items())]


def _finders(benchmark: DataFrame, edit_rate: float) -> list[PassageFinder]:
    """One finder for each block of items, so that what tasks receive is bounded."""
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    return [PassageFinder([(r["item_id"], normal(r["text"])) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == b).distinct().collect()], edit_rate)
            for b in range(n)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, distance, match_start, match_end) for each benchmark item
    found in a document; positions are in the text in lower case with single
    spaces.  Null or empty texts and items match nothing."""
    schema = "doc_id long, item_id long, distance int, match_start long, match_end long"
    out = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, edit_rate):
        def run(batches, finder=finder):
            for b in batches:
                rows = [(d, *hit) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) if t for hit in finder.find(normal(t))]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["doc_id", "item_id", "distance", "match_start", "match_end"])

        out = out.union(id_and_text(docs).mapInArrow(run, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    at = docs.columns.index("text")
    for finder in _finders(benchmark, edit_rate):
        def run(batches, finder=finder):
            for b in batches:
                clean = [not (t and finder.find(normal(t))) for t in b.column(at).to_pylist()]
                yield b.filter(pa.array(clean, pa.bool_())) if len(clean) else b

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
