"""Helpers that several operators share: tables, stored results, labelled samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.session import table_path, work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then start from files instead of recomputing what led to them,
    also after an executor is lost."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns most operators need, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fold(key: str, folds: int) -> Column:
    """Fold 0 .. folds-1 of a row, by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> tuple[list, np.ndarray, dict]:
    """Texts and labels of at most ``rows`` rows, half of them of each class where
    there are enough, and the number of labelled rows of each class.

    The choice follows a hash of the id, so it is the same on every run.  Texts
    of more than ``chars`` characters are not learned from, which bounds what
    reaches the driver.  Rows with a null label take no part."""
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")))
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    chosen = [r for k in (0, 1) for r in known.filter(F.col("label") == k).orderBy(order, "doc_id").limit(rows // 2).collect()]
    if not chosen:
        return [], np.zeros(0), totals
    picked = docs.sparkSession.createDataFrame(chosen, known.schema)
    got = (id_and_text(docs).join(F.broadcast(picked), "doc_id")
           .filter(F.coalesce(F.length("text"), F.lit(0)) <= chars)
           .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return got["text"].to_pylist(), got["label"].to_numpy().astype(float), totals


class Logistic:
    """Ridge logistic regression on a few columns, fitted by damped Newton steps.

    ``prior`` holds the weights (the constant first) that the fit stays near
    when the rows say little."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray | None = None,
                 ridge: float = 1.0, scale: bool = True):
        self.mean = x.mean(0) if scale else np.zeros(x.shape[1])
        self.sd = x.std(0) + 1e-9 if scale else np.ones(x.shape[1])
        z = self._design(x)
        start = np.zeros(z.shape[1]) if prior is None else np.asarray(prior, float)
        pull = np.full(z.shape[1], ridge)

        def loss(w):
            m = z @ w
            return float((weight * (np.logaddexp(0, m) - y * m)).sum() + (pull * (w - start) ** 2).sum() / 2)

        w, now = start.copy(), loss(start)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -40, 40)))
            h = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(pull)
            step, size = np.linalg.solve(h, z.T @ (weight * (y - p)) - pull * (w - start)), 1.0
            while size > 1e-4 and loss(w + size * step) > now:
                size /= 2
            if size <= 1e-4 or now - loss(w + size * step) < 1e-7 * (1 + abs(now)):
                break
            w = w + size * step
            now = loss(w)
        self.w = w

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.mean) / self.sd])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(x) @ self.w, -40, 40)))


def score_texts(docs: DataFrame, score) -> DataFrame:
    """(doc_id, score) of every row; ``score`` takes a list of texts, null as ''."""
    def run(batches):
        for b in batches:
            texts = b.column(1).fill_null("").to_pylist()
            values = np.asarray(score(texts), float) if texts else np.zeros(0)
            yield pa.record_batch([b.column(0), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")
