"""Where results go: catalog tables for reports and dimensions, keyed tables for streams.

A keyed table holds the newest value of each key.  A batch appends the rows it
changed, marked with its version (a stream's batch id), and readers take the
newest row of each key, so nothing is overwritten and a replayed batch adds
nothing new.  Every ``COMPACT_EVERY`` versions the newest rows are copied to a
new folder, where changes go from then on, so reads stay fast.  Older folders
aren't read again and may be deleted at any time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACT_EVERY = 100
_FROM, _PART = "from=", "_part"


def _create(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Create catalog table ``table`` with the rows of ``df``.

    Files that lie where the table would go, but belong to no table of this
    catalog, are left alone; the table then gets a folder of its own."""
    writer = df.write.format("parquet").partitionBy(*(partition_by or []))
    try:
        writer.saveAsTable(table)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        home = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
        writer.option("path", f"{home}/{table}-{uuid.uuid4().hex[:12]}").saveAsTable(table)


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Drop ``table`` if it exists, create it anew from ``df``, and return it.

    ``df`` must not read the table itself."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    _create(df, table, partition_by)
    return df.sparkSession.table(table)


def reload_table(df: DataFrame, table: str) -> DataFrame:
    """Empty ``table``, load it with ``df`` and return it.  Its columns, comments,
    properties and grants stay as declared; a missing table is created."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    else:
        _create(df, table)
    return spark.table(table)


def append_report(df: DataFrame, table: str) -> DataFrame:
    """Append a small report (a top-k) to ``table`` in one commit; returns its rows."""
    spark = df.sparkSession
    rows = spark.createDataFrame(df.collect(), df.schema).coalesce(1)
    if spark.catalog.tableExists(table):
        rows.select(*spark.table(table).columns).write.insertInto(table)
    else:
        _create(rows, table)
    return rows


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write a small report to a database table in one transaction.  Mode
    ``overwrite`` empties the table and keeps its definition."""
    df.repartition(1).write.jdbc(url, table, mode=mode, properties={"truncate": "true", **(properties or {})})


def _folders(spark: SparkSession, path: str) -> list[int]:
    """The versions from which the folders of a keyed table hold its changes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(hadoop.Path(f"{path}/{_FROM}*/_SUCCESS")) or []
    return sorted(int(s.getPath().getParent().getName()[len(_FROM):]) for s in done)


def has_rows(spark: SparkSession, path: str) -> bool:
    """True once something was written to a keyed table."""
    return bool(_folders(spark, path))


def _newest(spark: SparkSession, path: str, before: int | None, partitions: list | None) -> DataFrame | None:
    """The newest change (key, value, version) of each key, deletions included."""
    folders = [v for v in _folders(spark, path) if before is None or v <= before]
    if not folders:
        return None
    rows = spark.read.parquet(f"{path}/{_FROM}{folders[-1]:012d}")
    if before is not None:
        rows = rows.where(F.col("version") < before)
    if partitions is not None and _PART in rows.columns:
        rows = rows.where(F.col(_PART).cast("string").isin([str(p) for p in partitions]))
    last = F.max(F.struct("version", "value")).alias("last")
    return rows.groupBy("key").agg(last).select("key", "last.value", "last.version")


def read_keyed(spark: SparkSession, path: str, schema, before: int | None = None, partitions: list | None = None) -> DataFrame:
    """The content of a keyed table, or what it was before version ``before``.

    ``partitions`` limits the read to those values of the column that the table
    is partitioned by."""
    empty = spark.createDataFrame([], schema)
    rows = _newest(spark, path, before, partitions)
    if rows is None:
        return empty
    keys = rows.schema["key"].dataType.names
    return rows.where(F.col("value").isNotNull()).select(*(F.col(f"{'key' if c in keys else 'value'}.{c}").alias(c) for c in empty.columns))


def upsert(changes: DataFrame, path: str, keys: list[str], version: int, partition_by: str | None = None,
           deleted: DataFrame | None = None, keep=None) -> None:
    """Set the values of the keys in ``changes`` and remove the keys in ``deleted``.

    Only these rows are written.  Writing them again under the same version
    changes nothing.  With ``partition_by`` (one of ``keys``), reads can be
    limited to some of its values.  Rows that don't meet ``keep`` (a condition on
    the key's columns) are left behind when the table is next compacted."""
    spark = changes.sparkSession
    values = [c for c in changes.columns if c not in keys] or [F.lit(True).alias("present")]
    rows = changes.select(F.struct(*keys).alias("key"), F.struct(*values).alias("value"))
    if deleted is not None:
        rows = rows.unionByName(deleted.select(F.struct(*keys).alias("key"), F.lit(None).cast(rows.schema["value"].dataType).alias("value")))
    rows = rows.withColumn("version", F.lit(version).cast("long"))

    def write(df: DataFrame, start: int) -> None:
        if start == version and df.isEmpty():  # a folder needs rows to have columns
            return
        if partition_by:
            df = df.withColumn(_PART, F.col(f"key.{partition_by}").cast("string")).hint("rebalance", _PART)
        df.write.mode("append").partitionBy(*([_PART] if partition_by else [])).parquet(f"{path}/{_FROM}{start:012d}")

    folders = [v for v in _folders(spark, path) if v <= version]
    start = folders[-1] if folders else version
    if version - start >= COMPACT_EVERY:
        # What was there before this version: a replay of this batch finds it unchanged.
        old = _newest(spark, path, version, None).where(F.col("value").isNotNull())
        old = old.where(keep) if keep is not None else old
        write(old, version)
        start = version
    write(rows, start)


def publish(rows: DataFrame, path: str, keys: list[str], version: int, partition_by: str | None = None) -> None:
    """Make ``rows`` the whole content of a keyed table: keys not among them go."""
    rows = rows.persist()
    now = read_keyed(rows.sparkSession, path, rows.schema, before=version)
    same = F.struct(*rows.columns)
    changed = rows.select(*rows.columns, same.alias("_row")).join(now.select(same.alias("_row")), "_row", "left_anti").select(*rows.columns)
    upsert(changed, path, keys, version, partition_by, deleted=now.join(rows, keys, "left_anti"))
    rows.unpersist()


def add_counts(added: DataFrame, path: str, keys: list[str], version: int, count: str = "click_count",
               partition_by: str | None = None) -> DataFrame:
    """Add counts to those of a keyed table; returns the changed rows, persisted.

    They are added to the counts from before ``version``, so a replayed batch
    adds its counts once."""
    spark = added.sparkSession
    # The touched partition values are a handful of days: a small list.
    touched = [r[0] for r in added.select(F.col(partition_by).cast("string")).distinct().collect()] if partition_by else None
    now = read_keyed(spark, path, added.schema, before=version, partitions=touched)
    changed = (added.alias("a").join(now.alias("n"), keys, "left")
               .select(*keys, (F.col(f"a.{count}") + F.coalesce(F.col(f"n.{count}"), F.lit(0))).alias(count))).persist()
    upsert(changed, path, keys, version, partition_by)
    return changed


def add_members(new: DataFrame, path: str, key: str, version: int) -> None:
    """Add ids to a durable set; members already present are not written again."""
    now = read_keyed(new.sparkSession, path, new.select(key).schema, before=version)
    upsert(new.select(key).distinct().join(now, key, "left_anti"), path, [key], version)


def merge_members(new: DataFrame, path: str, key: str) -> DataFrame:
    """Merge ids into a durable set from outside its stream; returns all members.

    Such merges have versions of their own, each above the newest."""
    spark = new.sparkSession
    add_members(new, f"{path}/merged", key, (newest_version(spark, f"{path}/merged") or 0) + 1)
    return read_members(spark, path, new.select(key).schema)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The newest version written to a keyed table."""
    rows = _newest(spark, path, None, None)
    return None if rows is None else rows.agg(F.max("version")).first()[0]


def read_members(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """All members of a durable set, or those that batch ``before`` of its stream starts from.

    These are what earlier batches added and what was merged from outside by
    the time the batch first ran, which is noted so that a replay sees the same."""
    merged = None
    if before is not None:
        seen = T.StructType([T.StructField("batch", T.LongType()), T.StructField("merged", T.LongType())])
        note = read_keyed(spark, f"{path}/seen", seen).where(F.col("batch") == before).first()
        merged = note["merged"] if note else (newest_version(spark, f"{path}/merged") or 0)
        if note is None:
            upsert(spark.createDataFrame([(before, merged)], seen), f"{path}/seen", ["batch"], before, keep=F.col("key.batch") >= before - 1)
        merged += 1
    return read_keyed(spark, path, schema, before).unionByName(read_keyed(spark, f"{path}/merged", schema, merged)).distinct()
