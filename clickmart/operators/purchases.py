"""What users pay for: products bought together, orders left unpaid, and the ads before a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.kinds import category_kind, product_kind, product_mentions
from clickmart.functions.timeparts import parse_utc
from clickmart.operators import sequences as seq
from clickmart.session import checkpoint_root

# Products of a basket whose pairs one task lists.  A very large basket is
# shared out in steps of this size.
PAIR_STEP = 200


def baskets(actions: DataFrame) -> DataFrame:
    """(action_id, ids): the distinct products of each payment that names any, sorted."""
    ids = F.sort_array(F.array_distinct(product_mentions()))
    return actions.where(product_kind() == "pay").select("action_id", ids.alias("ids")).where(F.size("ids") > 0)


def bought_together(actions: DataFrame) -> DataFrame:
    """Each pair of products that shares a basket, with its lift.

    The lift is how many times more often the two are bought together than
    they would be by chance.
    """
    checkpoint_root(actions.sparkSession)
    all_baskets = baskets(actions).checkpoint()
    # Steps of one basket go to different tasks; each lists the pairs of its own products with later ones.
    steps = (all_baskets.where(F.size("ids") > 1)
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("ids") - 1, F.lit(PAIR_STEP))))
             .repartition("action_id", "start"))
    firsts = steps.select("start", "ids", F.posexplode(F.slice("ids", F.col("start"), PAIR_STEP)).alias("at", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("ids", F.col("start") + F.col("at") + 1, F.size("ids"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    each = all_baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = all_baskets.count()

    def held(side: str) -> DataFrame:
        return each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"{side}_baskets"))

    lift = F.col("baskets") * F.lit(float(total)) / (F.col("a_baskets").cast("double") * F.col("b_baskets"))
    return (pairs.join(held("a"), "product_a").join(held("b"), "product_b")
            .select("product_a", "product_b", "baskets", "a_baskets", "b_baskets", lift.alias("lift")))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products a user ordered after last paying for them, or without ever paying.

    One payment settles all orders of the product up to its time, in any session.
    """
    mentions = (actions.withColumn("ts", parse_utc("action_time")).where(F.col("ts").isNotNull() & product_kind().isin("order", "pay"))
                .select("user_id", "ts", product_kind().alias("kind"), F.explode(F.array_distinct(product_mentions())).alias("product_id")))
    keys = ["user_id", "product_id"]
    paid = mentions.where("kind = 'pay'").groupBy(*keys).agg(F.max("ts").alias("paid_at"))
    return (mentions.where("kind = 'order'").join(paid, keys, "left").where("paid_at IS NULL OR ts > paid_at")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.min("ts").alias("first_ordered_at"), F.max("ts").alias("last_ordered_at")))


def customer_value(actions: DataFrame) -> DataFrame:
    """Every paying user with scores from 1 to 5 for how recently, how often and how much they buy.

    A score says in which fifth of all users a value lies.  It comes from a
    histogram of the values, so users are never sorted in one task.
    """
    checkpoint_root(actions.sparkSession)
    paid = actions.where(product_kind() == "pay").select("user_id", parse_utc("action_time").alias("ts"), F.size(product_mentions()).alias("n"))
    users = (paid.where(F.col("ts").isNotNull() & (F.col("n") > 0)).groupBy("user_id")
             .agg(F.max("ts").alias("last_paid_at"), F.count(F.lit(1)).alias("payments"), F.sum("n").alias("products"))).checkpoint()
    total = users.count()
    for value, score in (("last_paid_at", "recency"), ("payments", "frequency"), ("products", "volume")):
        users = fifths(users, value, score, total)
    return users.select("user_id", "last_paid_at", "payments", "products", "recency", "frequency", "volume")


def fifths(df: DataFrame, value: str, name: str, total: int) -> DataFrame:
    """Add ``name``: 1 + 5 x the share of the ``total`` rows with a smaller ``value``, rounded down.

    Equal values share a score.  Values are counted per range first, so only
    the few range totals are added up in one place."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_in"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("_n").over(within), F.lit(0))
    scores = (counts.withColumn("_smaller", smaller).join(F.broadcast(ranges), "_range")
              .select(value, (1 + F.floor(5 * (F.col("_smaller") + F.col("_before")) / F.lit(total))).cast("int").alias(name)))
    return df.join(scores, value)


def ad_attribution(clicks: DataFrame, actions: DataFrame, window: Column | None = None, **slicing) -> DataFrame:
    """Per ad, its clicks and the payments credited to it.

    A payment goes to its user's latest ad click at or before it, unless that
    lies more than ``window`` (default 7 days) back.  Of clicks at the same time
    the one with the largest offset counts.

    Clicks and payments form one sequence per user, along which the last click
    is carried forward; users with very many rows are split.
    """
    window = window if window is not None else F.expr("INTERVAL 7 DAYS")
    click = F.struct("ad_id", F.col("event_time").alias("at")).alias("click")
    paid = actions.where(category_kind() == "pay").select("user_id", parse_utc("action_time").alias("ts"), F.lit(1).alias("paid"), F.col("action_id").alias("id"))
    events = (clicks.select("user_id", F.col("event_time").alias("ts"), F.lit(0).alias("paid"), F.col("offset_id").alias("id"), click)
              .unionByName(paid.where(F.col("ts").isNotNull()), allowMissingColumns=True))
    events = seq.carry_forward(events, "user_id", ["ts", "paid", "id"], "click", "last", **slicing)
    credited = (F.col("paid") == 1) & (F.col("ts") <= F.col("last.at") + window)
    return (events.where((F.col("paid") == 0) | credited).groupBy(F.col("last.ad_id").alias("ad_id"))
            .agg(F.count_if(F.col("paid") == 0).alias("clicks"), F.count_if(F.col("paid") == 1).alias("payments"),
                 F.count_distinct(F.when(F.col("paid") == 1, F.col("user_id"))).alias("paying_users"))
            .withColumn("payment_rate", F.col("payments") / F.col("clicks")))


# Reference SQL (DuckDB) over views named after the tables.
_PRODUCT_LISTS = """
WITH a AS (SELECT DISTINCT * FROM user_visit_action),
l AS (SELECT action_id, user_id, TRY_CAST(action_time AS TIMESTAMP) AS ts, order_product_ids IS NOT NULL AS ordered,
             list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(order_product_ids, pay_product_ids), ','),
               lambda t: TRY_CAST(trim(t) AS BIGINT)), lambda v: v IS NOT NULL))) AS ids
      FROM a WHERE NOT (click_product_id IS NOT NULL AND click_product_id > -1)
        AND (order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL))
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _PRODUCT_LISTS + """
, i AS (SELECT action_id, unnest(ids) AS p FROM l WHERE NOT ordered),
n AS (SELECT p, count(*) AS n FROM i GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets, any_value(na.n) AS a_baskets, any_value(nb.n) AS b_baskets,
       count(*) * (SELECT count(DISTINCT action_id) FROM i)::DOUBLE / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i x JOIN i y ON x.action_id = y.action_id AND x.p < y.p JOIN n na ON na.p = x.p JOIN n nb ON nb.p = y.p GROUP BY x.p, y.p"""

UNPAID_ORDERS_SQL = _PRODUCT_LISTS + """
, m AS (SELECT user_id, ts, ordered, unnest(ids) AS product_id FROM l WHERE ts IS NOT NULL)
SELECT user_id, product_id, count(*) AS orders, min(ts) AS first_ordered_at, max(ts) AS last_ordered_at
FROM m o WHERE ordered AND NOT EXISTS (SELECT 1 FROM m p WHERE NOT p.ordered AND p.user_id = o.user_id
  AND p.product_id = o.product_id AND p.ts >= o.ts)
GROUP BY user_id, product_id"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_visit_action),
l AS (SELECT user_id, TRY_CAST(action_time AS TIMESTAMP) AS ts,
             len(list_filter(string_split(pay_product_ids, ','), lambda t: TRY_CAST(trim(t) AS BIGINT) IS NOT NULL)) AS n
      FROM a WHERE NOT (click_product_id IS NOT NULL AND click_product_id > -1) AND order_product_ids IS NULL AND pay_product_ids IS NOT NULL),
u AS (SELECT user_id, max(ts) AS last_paid_at, count(*) AS payments, CAST(sum(n) AS BIGINT) AS products FROM l
      WHERE ts IS NOT NULL AND n > 0 GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER () AS INTEGER) AS volume
FROM u"""
