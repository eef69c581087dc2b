"""Small hand-made tables with known answers (all rows are invented for the tests)."""

from clickmart.sources.tables import AD_BLACKLIST, CITY_INFO, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION

# action_id, user_id, session_id, page_id, action_time, click_category_id, click_product_id,
# order_category_ids, pay_category_ids, city_id
ACTIONS = [
    (1, 1, "s1", 1, "2019-03-20 10:00:00", 1, 1, None, None, 1),
    (2, 1, "s1", 2, "2019-03-20 10:00:01", 1, 1, None, None, 1),
    (3, 1, "s1", 3, "2019-03-20 10:00:01", 1, 1, None, None, 7),
    (4, 2, "s2", 1, "2019-03-20 11:00:00", 2, 1, None, None, 19),
    (5, 2, "s2", 9, "2019-03-20 11:00:01", 2, 2, None, None, 1),
    (6, 2, "s2", 2, "2019-03-20 11:00:02", -1, -1, "2,3", None, 1),
    (7, 3, "s3", 1, "2019-03-21 09:00:00", 3, 3, "4", None, 7),
    (8, 3, "s3", 2, "2019-03-21 09:00:01", 3, 4, None, None, 7),
    (9, 3, "s3", 1, "2019-03-21 09:00:02", -1, -1, "3,3", "1", 2),
    (10, 9, "s4", 3, "2019-03-22 08:00:00", -1, -1, None, "2,5,", 2),
    (11, 9, "s4", 5, "2019-03-22 08:00:01", 1, 1, None, None, 2),
    (12, 9, "s4", 5, "2019-03-22 08:00:02", 1, 2, None, None, 99),
]

CITIES = [(1, "北京", "华北"), (7, "天津", "华北"), (19, "保定", "华北"), (2, "上海", "华东")]
USERS = [(1, "u1", "U1", 25, "teacher", "M"), (2, "u2", "U2", 30, "sales", "F"), (3, "u3", "U3", 45, "doctor", "M")]
PRODUCTS = [(p, f"product {p}", None) for p in range(1, 5)]

# Three micro-batches of feed lines: epoch_ms,area,city,user,ad.
FEED_BATCHES = [
    ["1561088760000,华东,杭州,103,5", "1561088761000,华东,上海,103,5", "1561088820000,华北,北京,100,1"],
    ["1561088880000,华东,杭州,103,2", "1561088881000,华东,杭州,101,5", "oops,华东"],
    ["1561092420000,华北,北京,100,1"],
]


def write_tables(spark, folder):
    """Write the batch golden tables as Parquet under ``folder``."""
    actions = [(a, t[:10], u, s, p, t, None, cc, cp, o, None, pay, None, c)
               for a, u, s, p, t, cc, cp, o, pay, c in ACTIONS]
    spark.createDataFrame(actions, USER_VISIT_ACTION).write.mode("overwrite").parquet(
        f"{folder}/user_visit_action.parquet")
    spark.createDataFrame(CITIES, CITY_INFO).write.mode("overwrite").parquet(f"{folder}/city_info.parquet")
    spark.createDataFrame(USERS, USER_INFO).write.mode("overwrite").parquet(f"{folder}/user_info.parquet")
    spark.createDataFrame(PRODUCTS, PRODUCT_INFO).write.mode("overwrite").parquet(f"{folder}/product_info.parquet")
    spark.createDataFrame([], AD_BLACKLIST).write.mode("overwrite").parquet(f"{folder}/ad_blacklist.parquet")
