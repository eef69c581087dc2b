"""Text quality by compression.

Two zstandard dictionaries are built, one from good texts and one from bad
ones.  A text is compressed with both, in pieces short enough for the
dictionary to matter throughout, and the normalised difference of the sizes
says which kind it resembles.  A logistic fit on labelled texts that the
dictionaries haven't seen turns sizes into a calibrated probability.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import Logistic, fold, labelled_sample, read_table, score_texts

PIECE = 1024
LEVEL = 3


def _pieces(text: str) -> list[bytes]:
    raw = text.encode("utf-8", "replace")
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)] or [b""]


def _dictionary(texts: list[str], size: int) -> bytes:
    pieces = [p for t in texts for p in _pieces(t) if len(p) > 8]
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: use them as they are
        return b"\n".join(pieces)[-size:]


class CompressionClassifier:
    """Probability that a text has label 1.

    With no labelled text of one class, every text gets the share of label 1
    (one half without labels)."""

    def __init__(self, texts: list[str], labels: np.ndarray, totals: dict[int, int], dictionary_bytes: int = 110_000):
        seen = sum(totals.values())
        self.share = totals.get(1, 0) / seen if seen else 0.5
        self.dictionaries, self.model = None, None
        if len(set(labels.tolist())) < 2 or len(texts) < 8:
            return
        learn = np.arange(len(texts)) % 2 == 0
        sides = [[t for t, k, y in zip(texts, learn, labels, strict=True) if k and y == side] for side in (1, 0)]
        rest = [t for t, k in zip(texts, learn, strict=True) if not k]
        if not all(sides) or not rest:
            return
        self.dictionaries = [_dictionary(side, dictionary_bytes) for side in sides]
        y = labels[~learn]
        weight = np.where(y == 1, totals[1] / max(1, y.sum()), totals[0] / max(1, (1 - y).sum()))
        x = self._sizes(rest)
        self.model = Logistic(np.column_stack([x, x * x]), y, weight * len(y) / weight.sum(), ridge=0.1)

    def _compressors(self):
        for raw in self.dictionaries:
            made = zstandard.ZstdCompressionDict(raw)
            made.precompute_compress(level=LEVEL)
            yield zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_checksum=False,
                                           write_content_size=False, write_dict_id=False)

    def _sizes(self, texts: list[str], compressors=None) -> np.ndarray:
        good, bad = compressors or self._compressors()
        out = np.empty((len(texts), 5))
        for i, text in enumerate(texts):
            pieces = _pieces(text)
            g = np.array([len(good.compress(p)) for p in pieces], float)
            b = np.array([len(bad.compress(p)) for p in pieces], float)
            each, chars = (b - g) / (b + g), sum(map(len, pieces)) + 1
            out[i] = (b.sum() - g.sum()) / (b.sum() + g.sum()), each.min(), each.max(), g.sum() / chars, np.log(chars)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        if self.model is None:
            return np.full(len(texts), self.share)
        if not hasattr(self, "_ready"):
            self._ready = list(self._compressors())
        x = self._sizes(texts, self._ready)
        return self.model.score(np.column_stack([x, x * x]))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_ready"}


def text_quality(docs: DataFrame, labels: DataFrame, train_rows: int = 6000, train_chars: int = 50_000) -> DataFrame:
    """(doc_id, score) of every document; null texts count as empty.

    Learns from ``labels`` (doc_id, quality), from at most ``train_rows`` of
    its rows whose texts have up to ``train_chars`` characters."""
    model = CompressionClassifier(*labelled_sample(docs, labels, "quality", train_rows, train_chars))
    return score_texts(docs, model.score)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in five is held out of training."""
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    return (text_quality(read_table(spark, folder, "documents"), labels)
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
