"""Ad-click analytics over typed clicks (batch backfills of the stream jobs).

Counts per (user, day, ad) and per (day, area, ad) are partial aggregates, so
a heavily clicked ad or an abusive user adds at most one row per task to the
shuffle.  Per-group top-k uses a window limit, which Spark evaluates as a
partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.formatting import pairs_json
from clickmart.functions.timeparts import utc_hhmm, utc_hour_start, utc_minute_start
from clickmart.sources.feed import click_validity, trimmed_fields, typed_click_columns, with_day


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user, ad)."""
    return (with_day(clicks).groupBy("day", "user_id", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def abusive_users(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with some (day, ad) count at or above the threshold."""
    return (user_ad_daily_counts(clicks).where(F.col("click_count") >= threshold)
            .select("user_id").distinct())


def abuser_first_flag(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Per abusive user, the click that first brought a (day, ad) count to the threshold.

    Only the first ``threshold`` clicks of a group matter, so the window keeps
    at most that many rows per group and task before the shuffle.
    """
    w = Window.partitionBy("user_id", "day", "ad_id").orderBy("event_time", "offset_id")
    nth = (with_day(clicks).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= threshold)
           .where(F.col("_n") == threshold))
    first = nth.groupBy("user_id").agg(F.min(F.struct(
        F.col("event_time").alias("flagged_at"), "offset_id", "day", "ad_id")).alias("f"))
    return first.select("user_id", "f.day", "f.ad_id", "f.flagged_at", "f.offset_id")


def blacklisted_users(blacklist: DataFrame) -> DataFrame:
    """Distinct user ids of a blacklist, whatever the time or reason."""
    return blacklist.select("user_id").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not on the blacklist."""
    return clicks.join(blacklisted_users(blacklist), "user_id", "left_anti").select(*clicks.columns)


def merge_blacklist(existing: DataFrame, new_members: DataFrame) -> DataFrame:
    """The union of two member sets, each user once."""
    return existing.select("user_id").unionByName(new_members.select("user_id")).distinct()


def billable_clicks(log: DataFrame, blacklist: DataFrame, threshold: int = 100) -> DataFrame:
    """Per day and ad: all clicks, retries, clicks of blocked users, and those to charge for.

    Of equal lines the first record counts and the others are retries, so each
    distinct line is judged once.  A user is blocked from the time on the
    blacklist, and after the click that made ``threshold`` on one ad and day.
    """
    lines = (log.where(click_validity()).groupBy(*[field.alias(f"_f{i}") for i, field in enumerate(trimmed_fields())])
             .agg(F.min("offset_id").alias("offset_id"), F.min_by("value", "offset_id").alias("value"), F.count(F.lit(1)).alias("n")))
    clicks = with_day(lines.select("offset_id", "n", *typed_click_columns()))
    listed = blacklist.groupBy("user_id").agg(F.min("blocked_at").alias("blocked_at"))
    valid = log.where(click_validity()).select("offset_id", *typed_click_columns())
    flagged = abuser_first_flag(valid, threshold).select("user_id", "flagged_at", F.col("offset_id").alias("flag"))
    users = listed.join(flagged, "user_id", "full")
    later = F.struct("event_time", "offset_id") > F.struct(F.col("flagged_at").alias("event_time"), F.col("flag").alias("offset_id"))
    blocked = F.coalesce(F.col("blocked_at") <= F.col("event_time"), F.lit(False)) | (F.col("flag").isNotNull() & later)
    return (clicks.join(users, "user_id", "left").groupBy("day", "ad_id")
            .agg(F.sum("n").alias("clicks"), F.sum(F.col("n") - 1).alias("retries"), F.count_if(blocked).alias("blocked"),
                 F.count_if(~blocked).alias("billable")))


def daily_area_city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad)."""
    return (with_day(clicks).groupBy("day", "area", "city_name", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_ads_json(counts: DataFrame, groups: list[str], n: int, count_col: str = "click_count") -> DataFrame:
    """The ``n`` ads with most clicks per group, ties by ad id, as a JSON list."""
    w = Window.partitionBy(*groups).orderBy(F.desc(count_col), F.asc("ad_id"))
    top = counts.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
    pairs = F.sort_array(F.collect_list(F.struct("_pos", F.col("ad_id").alias("k"), F.col(count_col).alias("n"))))
    return top.groupBy(*groups).agg(pairs_json(pairs).alias("ads_json"))


def daily_area_top_ads(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Per (day, area), the ``n`` most clicked ads as ``[{"ad":count},...]``."""
    counts = (with_day(clicks).groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count")))
    return top_ads_json(counts, ["day", "area"], n)


def newest_click_time(clicks: DataFrame):
    """The latest click time (one value)."""
    return clicks.agg(F.max("event_time")).first()[0]


def minute_trend(clicks: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Per ad, clicks in each minute of the ``minutes`` ending with ``as_of``'s minute.

    ``minutes_json`` lists only minutes with clicks, oldest first, as
    ``[{"HH:mm":count},...]``.
    """
    per_minute = (clicks.groupBy("ad_id", utc_minute_start("event_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return minute_counts_json(per_minute, as_of, minutes)


def minute_counts_json(per_minute: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Per ad, ``[{"HH:mm":n},...]`` over the ``minutes`` ending with ``as_of``'s minute.

    ``per_minute`` holds counts per (ad_id, minute start).
    """
    end = utc_minute_start(F.lit(as_of).cast("timestamp")) + F.expr("INTERVAL 1 MINUTE")
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    window = per_minute.where((F.col("minute") >= start) & (F.col("minute") < end))
    pairs = F.sort_array(F.collect_list(F.struct("minute", utc_hhmm("minute").alias("k"), "n")))
    return window.groupBy("ad_id").agg(pairs_json(pairs).alias("minutes_json"))


def late_click_audit(clicks: DataFrame, delay_seconds: float = 600) -> DataFrame:
    """Per click day: records, late records (lag over the delay) and the worst lag."""
    lag_us = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return (with_day(clicks).withColumn("_lag", lag_us).groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_lag") > int(delay_seconds * 1_000_000)).alias("late"),
        F.floor(F.max("_lag") / 1_000_000).cast("long").alias("max_lag_seconds")))


def ad_hourly_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC hour of click time."""
    return (clicks.groupBy("ad_id", utc_hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def daily_area_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct clicking users and clicks per (day, area)."""
    return (with_day(clicks).groupBy("day", "area")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")))


def blacklisted_click_share(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per click day, the share of clicks made by blacklisted users."""
    flagged = blacklisted_users(blacklist).withColumn("_blocked", F.lit(True))
    per_user = with_day(clicks).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    blocked = F.when(F.col("_blocked"), F.col("n")).otherwise(0)
    out = (per_user.join(flagged, "user_id", "left").groupBy("day")
           .agg(F.sum("n").alias("clicks"), F.sum(blocked).alias("blocked_clicks")))
    return out.withColumn("share", F.col("blocked_clicks") / F.col("clicks"))


def area_ad_share(clicks: DataFrame) -> DataFrame:
    """Each ad's clicks in each area and its share of the area's clicks."""
    counts = clicks.groupBy("area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.withColumn("share", F.col("clicks") / F.sum("clicks").over(Window.partitionBy("area")))


def approx_distinct_users_per_ad_day(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per (day, ad) from a mergeable HLL sketch.

    With ``2**lg_k`` buckets the relative standard error is about
    ``1.04 / sqrt(2**lg_k)`` (0.8% at 14), and small groups are counted exactly.
    """
    return (with_day(clicks).groupBy("day", "ad_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_est")))


def ad_totals(clicks: DataFrame) -> DataFrame:
    """All-time clicks per ad."""
    return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def heavy_hitters(counts: DataFrame, support: float = 0.01) -> DataFrame:
    """Ads whose count is at least ``support`` of the sum over all ads.

    ``counts`` has one row per ad, so the total is a single number taken
    from that small table.
    """
    total = counts.agg(F.sum("click_count")).first()[0] or 0
    return (counts.where(F.col("click_count") >= F.lit(support * total))
            .select("ad_id", F.col("click_count").cast("double").alias("clicks_est")))


def heavy_hitter_ads(clicks: DataFrame, support: float = 0.01) -> DataFrame:
    """Ads receiving at least ``support`` of all clicks, with their counts."""
    return heavy_hitters(ad_totals(clicks), support)


def first_of_each_click(log: DataFrame) -> DataFrame:
    """One row per distinct click of the raw feed: the record with the smallest offset.

    Two valid records are the same click when their five trimmed text fields
    are equal, so the key is the trimmed text itself.
    """
    valid = log.where(click_validity(need_area=True))
    key = [field.alias(f"_f{i}") for i, field in enumerate(trimmed_fields())]
    first = valid.groupBy(*key).agg(F.min("offset_id").alias("offset_id"),
                                    F.min_by("value", "offset_id").alias("value"))
    return with_day(first.select("offset_id", *typed_click_columns())).select(
        "offset_id", "event_time", "day", "area", "city_name", "user_id", "ad_id")


# Reference SQL (DuckDB) over views named after the tables.  The shared CTE
# types the valid feed records.
CLICKS_CTE = """
WITH p AS (
  SELECT offset_id, arrival_time, value, string_split(value, ',') AS parts FROM ad_click_log),
f AS (
  SELECT offset_id, arrival_time, len(parts) AS n, TRY_CAST(trim(parts[1]) AS BIGINT) AS ms,
         trim(parts[2]) AS area, trim(parts[3]) AS city_name,
         TRY_CAST(trim(parts[4]) AS BIGINT) AS user_id, TRY_CAST(trim(parts[5]) AS BIGINT) AS ad_id, value
  FROM p),
c AS (
  SELECT offset_id, arrival_time, make_timestamp(ms * 1000) AS event_time, area, city_name, user_id, ad_id,
         CAST(make_timestamp(ms * 1000) AS DATE) AS day
  FROM f WHERE value IS NOT NULL AND n >= 5 AND ms IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
    AND length(city_name) > 0)
"""

# Tables that are kept by area hold no clicks without one.
AREA_CLICKS_CTE = CLICKS_CTE.replace("length(city_name) > 0", "length(city_name) > 0 AND length(area) > 0")

PARSE_AD_CLICKS_SQL = CLICKS_CTE + "SELECT offset_id, event_time, area, city_name, user_id, ad_id FROM c"

ABUSIVE_USERS_SQL = CLICKS_CTE + """
SELECT DISTINCT user_id FROM c GROUP BY user_id, day, ad_id HAVING count(*) >= 100"""

DROP_BLACKLISTED_CLICKS_SQL = CLICKS_CTE + """
SELECT offset_id, event_time, area, city_name, user_id, ad_id FROM c
WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)"""

BLACKLIST_MERGE_SQL = CLICKS_CTE + """
SELECT user_id FROM ad_blacklist
UNION SELECT user_id FROM c GROUP BY user_id, day, ad_id HAVING count(*) >= 100"""

ABUSER_FIRST_FLAG_SQL = CLICKS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY user_id, day, ad_id ORDER BY event_time, offset_id) AS k FROM c),
fl AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, offset_id) AS o FROM r WHERE k = 100)
SELECT user_id, day, ad_id, event_time AS flagged_at, offset_id FROM fl WHERE o = 1"""

DAILY_AREA_TOP3_ADS_SQL = CLICKS_CTE + """
, cnt AS (SELECT day, area, ad_id, count(*) AS n FROM c GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY n DESC, ad_id) AS pos FROM cnt)
SELECT day, area, '[' || string_agg('{"' || ad_id || '":' || n || '}', ',' ORDER BY pos) || ']' AS ads_json
FROM r WHERE pos <= 3 GROUP BY day, area"""

LAST_HOUR_AD_TREND_SQL = CLICKS_CTE + """
, e AS (SELECT date_trunc('minute', max(event_time)) + INTERVAL 1 MINUTE AS hi FROM c),
m AS (SELECT ad_id, date_trunc('minute', event_time) AS mi, count(*) AS n FROM c, e
      WHERE event_time >= e.hi - INTERVAL 60 MINUTE AND event_time < e.hi GROUP BY 1, 2)
SELECT ad_id, '[' || string_agg('{"' || strftime(mi, '%H:%M') || '":' || n || '}', ',' ORDER BY mi) || ']'
       AS minutes_json FROM m GROUP BY ad_id"""

LATE_CLICK_AUDIT_SQL = CLICKS_CTE + """
, l AS (SELECT day, epoch_us(arrival_time) - epoch_us(event_time) AS lag FROM c)
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE lag > 600000000) AS BIGINT) AS late,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds FROM l GROUP BY day"""

AD_HOURLY_COUNTS_SQL = CLICKS_CTE + """
SELECT ad_id, date_trunc('hour', event_time) AS hour_start, CAST(count(*) AS BIGINT) AS click_count
FROM c GROUP BY 1, 2"""

DAILY_AREA_ACTIVE_AD_USERS_SQL = CLICKS_CTE + """
SELECT day, area, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS clicks
FROM c GROUP BY 1, 2"""

BLACKLISTED_CLICK_SHARE_SQL = CLICKS_CTE + """
, b AS (SELECT day, user_id IN (SELECT user_id FROM ad_blacklist) AS blocked FROM c)
SELECT day, CAST(count(*) AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE blocked) AS BIGINT) AS blocked_clicks,
       count(*) FILTER (WHERE blocked) / count(*) AS share FROM b GROUP BY day"""

AREA_AD_SHARE_SQL = CLICKS_CTE + """
, a AS (SELECT area, ad_id, count(*) AS clicks FROM c GROUP BY 1, 2)
SELECT area, ad_id, CAST(clicks AS BIGINT) AS clicks, clicks / sum(clicks) OVER (PARTITION BY area) AS share FROM a"""

APPROX_TOP_ADS_SQL = CLICKS_CTE + """
, t AS (SELECT ad_id, count(*) AS n FROM c GROUP BY ad_id)
SELECT ad_id, CAST(n AS DOUBLE) AS clicks_est FROM t WHERE n >= 0.01 * (SELECT sum(n) FROM t)"""

AD_TOTALS_SQL = AREA_CLICKS_CTE + "SELECT ad_id, CAST(count(*) AS BIGINT) AS click_count FROM c GROUP BY ad_id"

USER_AD_DAILY_COUNTS_SQL = AREA_CLICKS_CTE + """
SELECT day, user_id, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM c GROUP BY 1, 2, 3"""

DAILY_AREA_CITY_AD_COUNTS_SQL = CLICKS_CTE + """
SELECT day, area, city_name, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM c GROUP BY 1, 2, 3, 4"""

AD_CLICK_REJECTS_SQL = CLICKS_CTE + """
SELECT offset_id, value FROM ad_click_log WHERE offset_id NOT IN (SELECT offset_id FROM c)"""

def _kept_by_area(sql: str) -> str:
    return sql.replace(CLICKS_CTE, AREA_CLICKS_CTE)


DAILY_AREA_CITY_AD_COUNTS_STREAM_SQL = _kept_by_area(DAILY_AREA_CITY_AD_COUNTS_SQL)
DAILY_AREA_TOP3_ADS_STREAM_SQL = _kept_by_area(DAILY_AREA_TOP3_ADS_SQL)
LAST_HOUR_AD_TREND_STREAM_SQL = _kept_by_area(LAST_HOUR_AD_TREND_SQL)
BLACKLIST_GUARD_SQL = _kept_by_area(BLACKLIST_MERGE_SQL)

AD_CLICK_INGEST_SQL = AREA_CLICKS_CTE + """
SELECT offset_id, event_time, day, area, city_name, user_id, ad_id FROM c"""

AD_CLICK_DEDUP_SQL = AREA_CLICKS_CTE + """
, k AS (SELECT c.*, p.parts FROM c JOIN p USING (offset_id)),
fst AS (SELECT min(offset_id) AS offset_id FROM k
        GROUP BY trim(parts[1]), trim(parts[2]), trim(parts[3]), trim(parts[4]), trim(parts[5]))
SELECT offset_id, event_time, day, area, city_name, user_id, ad_id FROM c
WHERE offset_id IN (SELECT offset_id FROM fst)"""

AD_PAYMENT_ATTRIBUTION_SQL = CLICKS_CTE + """
, a AS (SELECT DISTINCT * FROM user_visit_action),
pay AS (SELECT action_id, user_id, TRY_CAST(action_time AS TIMESTAMP) AS ts FROM a
        WHERE NOT (click_category_id IS NOT NULL AND click_category_id <> -1) AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL),
cr AS (SELECT pay.action_id, pay.user_id, c.ad_id FROM pay JOIN c ON c.user_id = pay.user_id AND c.event_time <= pay.ts
         AND c.event_time >= pay.ts - INTERVAL 7 DAY
       QUALIFY row_number() OVER (PARTITION BY pay.action_id ORDER BY c.event_time DESC, c.offset_id DESC) = 1),
paid AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS paying_users FROM cr GROUP BY ad_id),
n AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(payments, 0) AS payments, coalesce(paying_users, 0) AS paying_users, coalesce(payments, 0) / clicks AS payment_rate
FROM n LEFT JOIN paid USING (ad_id)"""

BILLABLE_AD_CLICKS_SQL = ABUSER_FIRST_FLAG_SQL.replace("SELECT user_id, day, ad_id, event_time AS flagged_at, offset_id FROM fl WHERE o = 1", "") + """
, g AS (SELECT user_id, event_time AS flagged_at, offset_id AS flag FROM fl WHERE o = 1),
b AS (SELECT user_id, min(blocked_at) AS blocked_at FROM ad_blacklist GROUP BY user_id),
k AS (SELECT c.*, row_number() OVER (PARTITION BY trim(parts[1]), trim(parts[2]), trim(parts[3]), trim(parts[4]), trim(parts[5])
                                     ORDER BY offset_id) > 1 AS retry FROM c JOIN p USING (offset_id)),
o AS (SELECT day, ad_id, CASE WHEN retry THEN 'retry' WHEN blocked_at <= event_time OR event_time > flagged_at
               OR (event_time = flagged_at AND offset_id > flag) THEN 'blocked' ELSE 'billable' END AS outcome
      FROM k LEFT JOIN b USING (user_id) LEFT JOIN g USING (user_id))
SELECT day, ad_id, count(*) AS clicks, count(*) FILTER (WHERE outcome = 'retry') AS retries,
       count(*) FILTER (WHERE outcome = 'blocked') AS blocked, count(*) FILTER (WHERE outcome = 'billable') AS billable
FROM o GROUP BY day, ad_id"""
