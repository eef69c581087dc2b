"""The ad-click feed: raw ``epoch_ms,area,city_name,user_id,ad_id`` lines.

The same parser serves a table and a stream: it only uses row-wise column
expressions, so it runs inside whole-stage code generation either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.timeparts import utc_day
from clickmart.sources.tables import AD_CLICK_LOG

CLICK_COLUMNS = ["offset_id", "event_time", "area", "city_name", "user_id", "ad_id"]

# White space that may surround a field.
_BLANKS = " \t\n\x0b\f\r"

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999: the range a
# timestamp can hold.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _fields(value: str = "value") -> dict[str, Column]:
    parts = F.split(F.col(value), ",")

    def field(i):
        return F.btrim(F.get(parts, i), F.lit(_BLANKS))

    return {
        "parts": F.size(parts),
        "ms": field(0).try_cast("bigint"),
        "area": field(1),
        "city_name": field(2),
        "user_id": field(3).try_cast("bigint"),
        "ad_id": field(4).try_cast("bigint"),
    }


def trimmed_fields(value: str = "value") -> list[Column]:
    """The first five fields of a line as text, without surrounding white space."""
    return [F.btrim(F.get(F.split(F.col(value), ","), i), F.lit(_BLANKS)) for i in range(5)]


def click_validity(value: str = "value", need_area: bool = False) -> Column:
    """True for a line with five or more fields whose first, fourth and fifth
    are integers and whose third is non-empty, after trimming.

    The second may be empty, as for a city without a sales area, unless
    ``need_area`` is set, as for tables that are kept by area."""
    f = _fields(value)
    ok = (F.col(value).isNotNull() & (f["parts"] >= 5) & f["ms"].between(_MIN_MS, _MAX_MS)
          & f["user_id"].isNotNull() & f["ad_id"].isNotNull()
          & (F.length(f["city_name"]) > 0))
    if need_area:
        ok = ok & (F.length(f["area"]) > 0)
    return F.coalesce(ok, F.lit(False))


def typed_click_columns(value: str = "value") -> list[Column]:
    """The typed click fields of a valid line (event time in UTC)."""
    f = _fields(value)
    return [F.timestamp_millis(f["ms"]).alias("event_time"), f["area"].alias("area"),
            f["city_name"].alias("city_name"), f["user_id"].alias("user_id"), f["ad_id"].alias("ad_id")]


def parse_ad_clicks(log: DataFrame, *keep: str, need_area: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split feed records into typed clicks and rejected lines.

    Clicks are ``offset_id, event_time, area, city_name, user_id, ad_id`` plus
    ``keep``; rejects are ``offset_id, value``.  Retries stay: each record is
    one row.
    """
    flagged = log.withColumn("_valid", click_validity(need_area=need_area))
    clicks = flagged.where("_valid").select("offset_id", *typed_click_columns(), *keep)
    rejects = flagged.where(~F.col("_valid")).select("offset_id", "value")
    return clicks, rejects


def with_day(clicks: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of the click time."""
    return clicks.withColumn("day", utc_day("event_time"))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing under folder ``path``.

    A single file is streamed through its folder, filtered to its name.
    """
    reader = spark.readStream.schema(AD_CLICK_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def open_feed(spark: SparkSession, feed: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """``feed`` itself if it is a stream already, such as one from Kafka, else the
    stream of files in that folder."""
    return feed if isinstance(feed, DataFrame) else read_feed_stream(spark, feed, max_files_per_trigger)


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The feed from a Kafka topic, shaped like the feed table.

    Needs the Kafka connector on the classpath.  The record offset becomes
    ``offset_id``; with several partitions, combine partition and offset if a
    single increasing id is needed.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("offset").alias("offset_id"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))
