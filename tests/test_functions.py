"""Column helpers and small aggregates on invented rows."""
from clickmart.functions.idlists import id_list
from clickmart.operators.common import rank_desc, share_remark
from clickmart.operators.ads import merge_blacklist


def test_id_list_drops_junk_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("3, 3,n/a,,7,",), (None,), ("x, ,",)], "s string")
    got = [r[0] for r in df.select(id_list("s")).collect()]
    assert got == [[3, 3, 7], None, []]


def test_share_remark_ties_and_zero_rest(spark):
    # Invented city counts per (area, product).
    counts = spark.createDataFrame(
        [("north", 1, "b", 1), ("north", 1, "a", 2), ("north", 1, "c", 1), ("east", 1, "x", 1),
         ("west", 7, "p", 4), ("west", 7, "q", 1)],
        "area string, product_id bigint, city string, n bigint")
    got = {(r.area, r.product_id): (r.total, r.remark)
           for r in share_remark(counts, ["area", "product_id"], "city", "n", 2, "other").collect()}
    assert got == {("north", 1): (4, "a:50.00%, b:25.00%, other:25.00%"),
                   ("east", 1): (1, "x:100.00%, other:0.00%"),
                   ("west", 7): (5, "p:80.00%, q:20.00%, other:0.00%")}


def test_rank_desc_matches_sql_rank(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 2), ("a", 4, 1), ("b", 5, 9)],
                               "g string, id bigint, v bigint")
    got = sorted((r.id, r.rank) for r in rank_desc(df, ["g"], "v").collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 1)]
    top = sorted(r.id for r in rank_desc(df, ["g"], "v", max_rank=1).collect())
    assert top == [1, 2, 5]


def test_merge_blacklist_keeps_members_once(spark):
    existing = spark.createDataFrame([(1,), (1,), (2,)], "user_id bigint")
    new = spark.createDataFrame([(2,), (3,)], "user_id bigint")
    merged = merge_blacklist(existing, new)
    assert sorted(r.user_id for r in merged.collect()) == [1, 2, 3]
    assert sorted(merge_blacklist(merged, new).collect()) == sorted(merged.collect())


def test_partition_sizing_stays_within_the_session_setting(spark):
    from clickmart.session import partitions_for, shuffle_partitions
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark, 0) == min(configured, spark.sparkContext.defaultParallelism)
    assert partitions_for(spark, 10 ** 15) == configured
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == configured


def test_blacklist_merge_repeated_changes_nothing(spark, data_dir, scratch):
    import os
    import time

    from clickmart.plans import ad_jobs
    root = os.path.join(data_dir, "sf0.01")
    table = os.path.join(scratch, f"blacklist_{time.time_ns()}")
    first = sorted(r.user_id for r in ad_jobs.blacklist_merge(spark, root, table_path=table).collect())
    again = sorted(r.user_id for r in ad_jobs.blacklist_merge(spark, root, table_path=table).collect())
    assert first == again and len(first) == len(set(first))
