"""How likely texts are under a language model learned from the same corpus.

All training texts are cut into subwords once.  Passes over these find kinds of
text, count subwords and which of them follow each other, and train a small causal
attention model: in each round every task learns from its own texts, and the mean
of what the tasks learned is where the next round starts.  With counts of words by
kind of text, the model scores every text, next to a plain word-count model that
serves as the baseline.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.attention import STEP, WINDOWS, AttentionModel, Subwords, ranges
from llm.common import fold, read_table, stored
from llm.text_kinds import BUCKETS, KINDS, TURNS, TextKinds, buckets
from llm.words import blocks, mix, word_hashes

#: Words whose counts every task gets; the counts of all others are joined.
FREQUENT = 1 << 19
#: Columns with a word's chance in each kind of text.
CHANCES = [f"chance{k}" for k in range(KINDS)]
#: Share of a kind's own counts in a word's chance; counts over all texts give the rest.
OWN = 0.8
#: Lower log10 probabilities count as this one, so that their powers stay above 0.
LEAST_LOG = -250.0
_FLUSH = 1 << 21
#: Rounds of learning: each takes the windows up to this share that none took before, at this rate.
ROUNDS = [(1 / 64, 0.01), (1 / 32, 0.01), (1 / 16, 0.01), (1 / 8, 0.006), (1 / 4, 0.004), (1 / 2, 0.002), (1, 0.001)]
#: With fewer windows than this many steps need, each is learned from several times, but at most so often.
LEAST_STEPS, MOST_TIMES = 500, 64
#: Numbers of stored texts that are handled at once; one longer text is handled whole.
_PART = 1 << 20
#: Results of tasks that are added up at once; each takes about 3 MB.
TOGETHER = 16
LEARNED = "steps long, counts binary, change binary"


def _lower(word: bytes) -> bytes:
    return word.lower()  # of bytes, this changes A-Z only


class _Reader:
    """Words and subwords of the texts of a block."""

    def __init__(self, subwords: Subwords, raw: np.ndarray, at: np.ndarray):
        self.hashes, self.first = word_hashes(raw, at)
        self.distinct, sample, self.which, self.count = np.unique(self.hashes, return_index=True, return_inverse=True, return_counts=True)
        letters = raw.tobytes()
        spaces = np.isin(raw, np.frombuffer(b" \t\n\v\f\r", np.uint8))
        starts = ~spaces
        starts[1:] &= spaces[:-1]
        edges = at[:-1][at[:-1] < at[1:]]
        starts[edges] = ~spaces[edges]
        starts = np.flatnonzero(starts)
        stops = np.append(starts[1:], len(raw))
        self.ids, self.sizes = subwords.ids(self.distinct, lambda k: _lower(letters[starts[sample[k]]:stops[sample[k]]].split(None, 1)[0]))
        self.end = subwords.end

    def sequences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' subwords in a row, each text between two end marks."""
        texts = len(self.first) - 1
        begin = np.cumsum(self.sizes) - self.sizes
        place, size = np.append(begin, len(self.ids)), np.append(self.sizes, 1)
        mark = len(self.sizes)
        words = np.diff(self.first)
        order = np.full(len(self.which) + 2 * texts, mark)
        order[np.arange(len(self.which)) + 2 * np.repeat(np.arange(texts), words) + 1] = self.which
        flat = np.append(self.ids, self.end)[ranges(place[order], size[order])]
        total = np.concatenate([[0], np.cumsum(size[order])])
        starts = total[self.first[:-1] + 2 * np.arange(texts)]
        self.slots = total[:-1]  # where each word and end mark begins
        return flat, starts, total[self.first[1:] + 2 * np.arange(1, texts + 1)] - starts


def _packed(numbers: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary value for each text, with its numbers at[i] .. at[i+1]-1."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * numbers.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(numbers))])


def _unpacked(column: pa.Array, kind: np.dtype):
    """Parts of a column of ``_packed`` numbers, as in (numbers, where each text begins and the last one ends)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    first, size = 0, np.dtype(kind).itemsize
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _PART * size, "right")) - 1)
        part = np.frombuffer(data, np.uint8)[at[first]:at[last]] if at[last] > at[first] else np.zeros(0, np.uint8)
        yield part.view(kind), (at[first:last + 1] - at[first]) // size
        first = last


def _read(subwords: Subwords, kind: np.dtype):
    """Each text's subwords between two end marks, and the buckets of its words."""
    def run(batches):
        for b in batches:
            for _, _, raw, at in blocks(b.column(0)):
                block = _Reader(subwords, raw, at)
                flat, starts, _ = block.sequences()
                yield pa.record_batch([_packed(flat.astype(kind), np.append(starts, len(flat))), _packed(buckets(block.hashes), block.first)], names=["subwords", "words"])

    return run


def _counts(kinds: TextKinds):
    """(word, kind, n): partial counts of word hashes by the kind of text they are in."""
    def merged(parts):
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        count = np.stack([np.bincount(place, n, len(keys)) for n in np.concatenate([n for _, n in parts]).T], axis=1).astype(np.int64)
        at, kind = np.nonzero(count)
        return pa.record_batch([pa.array(keys[at].view(np.int64)), pa.array(kind), pa.array(count[at, kind])], names=["word", "kind", "n"])

    def run(batches):
        parts, held = [], 0
        for b in batches:
            for _, _, raw, at in blocks(b.column(0)):
                hashes, first = word_hashes(raw, at)
                distinct, which = np.unique(hashes, return_inverse=True)
                kind = np.repeat(kinds.of(distinct, which, first), np.diff(first))
                parts.append((distinct, np.bincount(which * KINDS + kind, minlength=len(distinct) * KINDS).reshape(-1, KINDS)))
                held += len(distinct)
                if held > _FLUSH:
                    yield merged(parts)
                    parts, held = [], 0
        if parts:
            yield merged(parts)

    return run


def _learned(steps: int, counts: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([steps]), pa.array([counts.astype(np.int64).tobytes()]), pa.array([change.astype(np.float32).tobytes()])],
                           names=["steps", "counts", "change"])


def _summed(texts: DataFrame, kind: np.dtype, of) -> DataFrame:
    """What ``of`` counts in parts of the texts, added up by each task."""
    def run(batches):
        total = 0
        for b in batches:
            for part in _unpacked(b.column(0), kind):
                total = total + of(*part)
        if not np.isscalar(total):
            yield _learned(0, total, np.zeros(0))

    return texts.mapInArrow(run, LEARNED)


def _turns(flat: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each window of some texts, which depends on the text and the window's place in it."""
    sums = np.add.reduceat(flat.astype(np.uint64) * mix(np.arange(len(flat), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)), at[:-1])
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return (mix(sums[owner] + mix(place.astype(np.uint64))) >> np.uint64(11)) / float(1 << 53)


def _trained(texts: DataFrame, kind: np.dtype, model: AttentionModel, since: float, until: float, rate: float, times: int) -> DataFrame:
    """How each task's texts change the model's weights, times the steps taken, when it
    learns from all windows whose turn is from ``since`` to ``until``."""
    def run(batches):
        own, rng = model.copy(), np.random.default_rng(5)
        for b in batches:
            for flat, at in _unpacked(b.column(0), kind):
                windows = model.windows(flat, at[:-1], np.diff(at))
                turn = _turns(flat, at, windows[-1])
                due = np.flatnonzero((turn >= since) & (turn < until))
                for _ in range(times):
                    due = rng.permutation(due)
                    own.fit(flat, windows, [due[k:k + WINDOWS] for k in range(0, len(due), WINDOWS)], rate)
        if own.step:
            yield _learned(own.step, np.zeros(0), (own.weights() - model.weights()) * own.step)

    return texts.mapInArrow(run, LEARNED)


def _added(batches):
    """The sum of rows of what tasks learned, as one row."""
    steps, counts, change = 0, 0, np.zeros(0)
    for b in batches:
        for n, c, d in zip(*(b.column(k) for k in range(3)), strict=True):
            steps, counts, d = steps + n.as_py(), counts + np.frombuffer(c.as_buffer(), np.int64), np.frombuffer(d.as_buffer(), np.float32)
            change = change + d if len(change) and len(d) else d if len(d) else change
    if not np.isscalar(counts):
        yield _learned(steps, counts, change)


def _total(learned: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The sum of what all tasks learned, added up a few at a time."""
    left = learned.rdd.getNumPartitions()
    while left > TOGETHER:
        left = -(-left // TOGETHER)
        learned = learned.repartition(left).mapInArrow(_added, LEARNED)
    for steps, counts, change in (b.columns for b in _added(learned.toArrow().to_batches())):
        return steps[0].as_py(), np.frombuffer(counts[0].as_buffer(), np.int64), np.frombuffer(change[0].as_buffer(), np.float32)
    return 0, np.zeros(0, np.int64), np.zeros(0, np.float32)


def _take_in(model: AttentionModel, learned: DataFrame) -> None:
    """Hand the model what all tasks counted and learned."""
    steps, counts, change = _total(learned)
    if len(counts):
        model.count(*np.split(counts.astype(float), [len(model.opens)]))
    if steps:
        model.move(change / steps)


def _model(texts: DataFrame, kind: np.dtype, opens: np.ndarray) -> AttentionModel:
    """An attention model that learned from every window of the texts."""
    model = AttentionModel(*(np.zeros(0, np.int64) for _ in range(3)), opens)
    counts = _total(_summed(texts, kind, lambda flat, at: np.bincount(flat, minlength=len(opens))))[1]
    if not len(counts):
        return model
    model.choose(counts)
    model.group_by(_total(_summed(texts, kind, lambda flat, at: model.preceding(flat)))[1])
    _take_in(model, _summed(texts, kind, lambda flat, at: np.concatenate([np.bincount(flat, minlength=len(opens)), model.neighbours(flat, at[:-1])])))
    times = min(MOST_TIMES, -(-LEAST_STEPS * WINDOWS * STEP // int(counts.sum())))
    since = 0.0
    for until, rate in ROUNDS:
        _take_in(model, _trained(texts, kind, model, since, until, rate, times))
        since = until
    return model


def _kinds(texts: DataFrame) -> TextKinds:
    """Kinds of text, told apart by the words of all texts."""
    kinds = TextKinds()
    for _ in range(TURNS):
        # Shares of texts are counted in thousandths.
        seen = _total(_summed(texts, np.uint16, lambda words, at: np.rint(1000 * kinds.seen(words, at)).astype(np.int64).reshape(-1)))[1]
        if len(seen):
            kinds.learn(seen.reshape(KINDS, BUCKETS + 1) / 1000)
    return kinds


def _scores(subwords: Subwords, model: AttentionModel, words: dict[str, np.ndarray], ends: int, end_chance: float, new: float):
    """Per text a row with what its frequent words and its end contribute to the
    baseline and to the score as a text of each kind (word null), and a row for
    every other word with the model's log10 probability of its spelling."""
    keys, counts = words["word"], words["n"]
    chances = [words[c] for c in CHANCES]

    def run(batches):
        for b in batches:
            for first, last, raw, at in blocks(b.column(2)):
                block, n = _Reader(subwords, raw, at), last - first
                flat, starts, lengths = block.sequences()
                spelled, opening = model.log10(flat, starts, lengths)
                spelled, opening = np.add.reduceat(spelled.astype(float), block.slots), opening[block.slots]
                # A word begins where one must, and is whole only if the next one begins after it.
                spelled = np.maximum(spelled - opening + np.append(opening[1:], 0), LEAST_LOG)
                tokens = np.diff(block.first)
                text = np.repeat(np.arange(n), tokens)
                at_word = spelled[np.arange(len(text)) + 2 * text + 1]
                at_end = np.log10(end_chance + new * 10.0 ** spelled[block.first[1:] + 2 * np.arange(n) + 1])
                place = np.minimum(np.searchsorted(keys, block.distinct.view(np.int64)), len(keys) - 1)
                place = np.where(keys[place] == block.distinct.view(np.int64), place, -1)[block.which]
                common, rare = place >= 0, place < 0
                place, owner, spelling = place[common], text[common], new * 10.0 ** at_word[common]
                base = np.bincount(owner, np.log10(counts[place] + 0.5), n) + np.log10(ends + 0.5)
                score = [np.bincount(owner, np.log10(c[place] + spelling), n) + at_end for c in chances]
                rows, m = b.column(0).to_numpy()[first:last], int(rare.sum())
                yield pa.record_batch([
                    pa.array(np.concatenate([rows, rows[text[rare]]])),
                    pa.concat_arrays([b.column(1).slice(first, n), pa.nulls(m, pa.int64())]),
                    pa.array(np.concatenate([np.zeros(n, np.int64), block.hashes[rare].view(np.int64)]), mask=np.arange(n + m) < n),
                    pa.array(np.concatenate([tokens + 1, np.zeros(m, np.int64)])),
                    pa.array(np.concatenate([np.bincount(text, common, n) + (ends > 0), np.zeros(m)]).astype(np.int64)),
                    pa.array(np.concatenate([base, at_word[rare]])),
                    *(pa.concat_arrays([pa.array(s), pa.nulls(m, pa.float64())]) for s in score)],
                    names=["row", "doc_id", "word", "tokens", "known", "base", *CHANCES])

    return run


def text_likelihood(docs: DataFrame, training: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Both scores are log10 probabilities of the lower-cased words of a text and
    its end.  The baseline gives a word that is c of N training tokens, V of
    them distinct, (c + 0.5) / (N + 0.5 (V + 1)).

    For ``score`` a text is of one of a few kinds, and its probability is the sum
    over them.  Each word is a repeated one, drawn by its counts in texts of that
    kind and in all, or a new one that the attention model spells from the context.

    ``tokenizer`` is a file of byte-pair ranks.  All counts, the kinds of text and
    the attention model are learned from the whole of ``training``.  Null texts are
    empty, and have an end only; without training texts all words are new, and an
    empty table gives an empty one.  Repeated rows are scored each."""
    spark, subwords = docs.sparkSession, Subwords(tokenizer)
    ends, kind = training.count(), np.min_scalar_type(subwords.end)
    given, training = spark.sparkContext.broadcast(subwords), training.select(F.col("text").cast("string").alias("text"))
    texts = stored(training.mapInArrow(lambda batches: _read(given.value, kind)(batches), "subwords binary, words binary"), "subwords")
    kinds, model = _kinds(texts.select("words")), _model(texts.select("subwords"), kind, subwords.openers())
    partial = stored(training.mapInArrow(_counts(kinds), "word long, kind long, n long"), "partial")
    counted = stored(partial.groupBy("word").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(CHANCES))), "counts")
    sums = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", *CHANCES)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total, distinct = sums[0] + ends, sums[-2] + (ends > 0)
    # As often as words were met once in training, a word will be new.
    new = min(0.999, max(0.001, sums[-1] / max(1, total)))
    repeated = (1 - new) * sums[0] / max(1, total)
    words = counted.select("word", "n", *((repeated * (OWN * F.col(c) / max(1, sums[k + 1]) + (1 - OWN) * F.col("n") / max(1, sums[0]))).alias(c)
                                          for k, c in enumerate(CHANCES)))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().sort_by("word")
    frequent = {c: top[c].to_numpy() if len(top) else np.zeros(1, np.int64) for c in ("word", "n")}
    frequent |= {c: top[c].to_numpy().astype(np.float32) if len(top) else np.full(1, 1e-9, np.float32) for c in CHANCES}
    shared = spark.sparkContext.broadcast((subwords, model, frequent, ends, (1 - new) * ends / max(1, total), new))
    parts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(lambda batches: _scores(*shared.value)(batches),
                               "row long, doc_id long, word long, tokens long, known long, base double, " + ", ".join(f"{c} double" for c in CHANCES)), "scores")
    n = F.coalesce("n", F.lit(0))
    spelling = new * F.pow(F.lit(10.0), "base")
    rare = (parts.filter("word is not null").select("row", "word", "base").join(words, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(n + 0.5)).alias("rest"),
                                *(F.sum(F.log10(F.coalesce(c, F.lit(0.0)) + spelling)).alias(f"rest_{c}") for c in CHANCES)))
    norm = float(np.log10(total + 0.5 * (distinct + 1)))
    as_kind = [F.col(c) + F.coalesce(f"rest_{c}", F.lit(0.0)) + float(np.log10(s)) for c, s in zip(CHANCES, kinds.share, strict=True)]
    return (parts.filter("word is null").join(rare, "row", "left")
            .select("doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("tokens") * norm).alias("base_score"),
                    F.greatest(*as_kind).alias("best"), F.array(*as_kind).alias("kinds"))
            .select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score",
                    (F.col("best") + F.log10(F.aggregate("kinds", F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - F.col("best"))))).alias("score")))


def likelihood_scores(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Likelihood of every document; one fold in five is held out of training.
    The ranks default to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    docs = read_table(spark, folder, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return text_likelihood(docs, docs.filter(fold("doc_id", 5) != 1), path).withColumn(
        "held_out", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)))
