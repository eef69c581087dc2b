"""What an action is.

The action log has no kind column: an action is a click, an order or a
payment according to which payload is filled, first match winning, and a
search when only a keyword is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.idlists import id_list


def is_category_click() -> Column:
    return F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)


def is_product_click() -> Column:
    return F.col("click_product_id").isNotNull() & (F.col("click_product_id") > -1)


def category_kind() -> Column:
    """click, order or pay by first match on the category payloads; else null."""
    return (F.when(is_category_click(), F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay")))


def _ids(col: str, parsed: bool) -> Column:
    return F.col(col) if parsed else id_list(col)


def category_mentions(parsed: bool = False) -> Column:
    """The category ids an action mentions under its first-match kind.

    ``parsed`` says the id lists are already ``array<bigint>`` (the typed
    action table) rather than comma-joined text.
    """
    return (F.when(is_category_click(), F.array(F.col("click_category_id")))
            .when(F.col("order_category_ids").isNotNull(), _ids("order_category_ids", parsed))
            .when(F.col("pay_category_ids").isNotNull(), _ids("pay_category_ids", parsed)))


def product_kind() -> Column:
    """click, order or pay by first match on the product payloads; else null."""
    return (F.when(is_product_click(), F.lit("click"))
            .when(F.col("order_product_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_product_ids").isNotNull(), F.lit("pay")))


def product_mentions(parsed: bool = False) -> Column:
    """The product ids an action mentions under its first-match kind."""
    return (F.when(is_product_click(), F.array(F.col("click_product_id")))
            .when(F.col("order_product_ids").isNotNull(), _ids("order_product_ids", parsed))
            .when(F.col("pay_product_ids").isNotNull(), _ids("pay_product_ids", parsed)))


def action_kind() -> Column:
    """click, order, pay, search or none, first match winning."""
    return F.coalesce(category_kind(),
                      F.when(F.col("search_keyword").isNotNull(), F.lit("search")),
                      F.lit("none"))
