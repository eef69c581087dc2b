"""Secrets in texts: known shapes, and strings too random to be words.

Assignments to names such as ``password``, cloud access keys and long
hexadecimal runs are found by pattern.  Other long runs of key characters go
through a battery of tests.  For the alphabet of the encoding that the run
seems to use, it asks how likely an ordinary identifier or word of that length
is to look as evenly spread (chi-squared) and to change between digits, small
and capital letters as often (runs).  A run whose neighbouring characters are
correlated is no random one.  The chances are judged within classes of length
and encoding such that about ``false_share`` of what is reported is false.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import id_and_text, read_table, stored
from llm.spans import matches

#: Known kinds and their patterns.  A shorter run than 16 or 18 characters is never a match of its own.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
#: What the tests look at: runs that mix kinds of characters.  In a run of small
#: letters alone, no test tells a random string from a long word.
MIXED = r"[0-9]|[a-z][A-Z]"
KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Per encoding: pattern, alphabet size, and the chance that two characters of an ordinary string in it are equal.
ENCODINGS = {"decimal": (r"^[0-9]+$", 10, 0.13), "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12), "letters": (r"^([a-z]+|[A-Z]+)$", 26, 0.07),
             "base32": (r"^[A-Z2-7]+$", 32, 0.07), "alphanumeric": (r"^([a-z0-9]+|[A-Z0-9]+)$", 36, 0.07), "base64": (r"^", 64, 0.06)}
#: How often ordinary identifiers change between kinds of character, per step.
CHANGE_RATE = 0.12


def _normal_below(z: Column) -> Column:
    """Chance that a standard normal value lies below z, also far out in the lower tail."""
    tail = F.exp(-z * z / 2) / (-z * math.sqrt(2 * math.pi))
    return F.when(z < -3, tail).otherwise(1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z)))


def _tested(runs: DataFrame) -> DataFrame:
    """Adds ``kind_of`` (encoding and length class) and ``chance`` to runs (value)."""
    encoding = F.coalesce(*(F.when(F.col("value").rlike(p), F.lit(name)) for name, (p, _, _) in ENCODINGS.items()))
    size, equal = (F.coalesce(*(F.when(F.col("encoding") == name, F.lit(float(e[k]))) for name, e in ENCODINGS.items())) for k in (1, 2))
    n = F.length("value").cast("double")
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c).cast("double"))
    runs = (runs.withColumn("encoding", encoding).withColumn("n", n).withColumn("size", size).withColumn("equal", equal)
            .withColumn("codes", F.filter(codes, lambda c: c > 0)))
    squares = F.aggregate(F.array_distinct("codes"), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter("codes", lambda x: x == c)), F.lit(2.0)))
    total = F.aggregate("codes", F.lit(0.0), lambda s, c: s + c)
    runs = runs.withColumn("even", F.col("size") / F.col("n") * squares - F.col("n")).withColumn("mean", total / F.col("n"))
    apart = F.transform("codes", lambda c: c - F.col("mean"))
    runs = runs.withColumn("apart", apart)
    spread = F.aggregate("apart", F.lit(0.0), lambda s, c: s + c * c)
    lagged = F.aggregate(F.zip_with("apart", F.slice("apart", 2, F.greatest(F.size("apart") - 1, F.lit(1))), lambda a, b: a * F.coalesce(b, F.lit(0.0))),
                         F.lit(0.0), lambda s, c: s + c)
    changes = F.length(F.regexp_replace("value", "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+", "x")) - 1
    runs = runs.withColumn("serial", lagged / F.greatest(spread, F.lit(1e-9))).withColumn("changes", changes.cast("double"))
    excess = (F.col("n") - 1) * (F.col("size") * F.col("equal") - 1)
    spread_text = _normal_below((F.col("even") - (F.col("size") - 1) - excess) / F.sqrt(2 * (F.col("size") - 1) + 4 * excess))
    steps = (F.col("n") - 1) * CHANGE_RATE
    changing = _normal_below(-(F.col("changes") - steps) / F.sqrt(steps * (1 - CHANGE_RATE)))
    x = -F.log(F.greatest(spread_text, F.lit(1e-150))) - F.log(F.greatest(changing, F.lit(1e-150)))
    random = ((F.col("even") - (F.col("size") - 1)) / F.sqrt(2 * (F.col("size") - 1)) < 4) & (F.abs("serial") * F.sqrt("n") < 3.3)
    return (runs.withColumn("x", x)
            .select(*(c for c in runs.columns if c in ("row", "start", "end")),
                    F.concat_ws("/", "encoding", F.least(F.floor(F.log2("n")), F.lit(9)).cast("string")).alias("kind_of"),
                    # Fisher's rule for two tests
                    F.when(random, F.exp(-F.col("x")) * (1 + F.col("x"))).otherwise(1.0).alias("chance")))


def _limits(tested: DataFrame, false_share: float) -> dict[str, float]:
    """Per class, the largest chance at which at most ``false_share`` of the runs
    below it are expected to be false.  Chances are counted in steps of a tenth
    of a power of ten, so only a small table reaches the driver."""
    step = F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-40)))), F.lit(400)).cast("int")
    counts = tested.groupBy("kind_of", step.alias("step")).agg(F.count("*").alias("n"))
    of = Window.partitionBy("kind_of")
    ranked = (counts.withColumn("all", F.sum("n").over(of)).withColumn("upto", F.sum("n").over(of.orderBy(F.desc("step"))))
              .withColumn("limit", F.pow(F.lit(10.0), -F.col("step") / 10)))
    good = ranked.filter(F.col("limit") * F.col("all") <= false_share * F.col("upto"))
    return {r["kind_of"]: r["limit"] for r in good.groupBy("kind_of").agg(F.max("limit").alias("limit")).collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """(doc_id, spans) of every document; ``spans`` is an array of (start, place, end)
    by start, where ``place`` is the kind's index in KINDS.  Null texts have none.
    Random runs that overlap a known kind aren't reported again."""
    text = F.coalesce("text", F.lit(""))

    def placed(kind: int, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("place"), s["end"].alias("end")))

    assigned = F.filter(F.when(text.rlike("[:=]"), matches(text, ASSIGNMENT)), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 12)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    known = F.array_sort(F.concat(placed(0, F.coalesce(assigned, none)),
                                  placed(1, F.when(text.contains("AKIA"), matches(text, ACCESS_KEY)).otherwise(none)), placed(2, matches(text, HEX_RUN))))
    rows = stored(id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", known.alias("known"), F.when(text.rlike(MIXED), matches(text, KEY_RUN)).alias("runs")), "secrets")
    runs = rows.select("row", "known", F.explode("runs").alias("r")).filter(
        ~F.exists("known", lambda s: (s["start"] < F.col("r.end")) & (s["end"] > F.col("r.start")))).select("row", "r.start", "r.end", "r.value")
    tested = stored(_tested(runs).filter("chance < 1"), "runs")
    limits = _limits(tested, false_share)
    passed = F.coalesce(*(F.when(F.col("kind_of") == k, F.col("chance") <= v) for k, v in limits.items()), F.lit(False))
    more = tested.filter(passed).groupBy("row").agg(F.collect_list(F.struct("start", F.lit(3).alias("place"), "end")).alias("more"))
    return rows.drop("runs").join(more, "row", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "more"))).alias("spans"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["place"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known kind, a digest of their places,
    and the places of all secrets."""
    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["place"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["place"] < 3)
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
