"""Comma-joined id lists as arrays of longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_list(col: str | Column) -> Column:
    """Split a comma-joined id list into ``array<bigint>``.

    Tokens are trimmed; empty and non-numeric tokens (``n/a``, a trailing
    comma) are dropped; order and repeats are kept.  A null list stays null and
    a list without a valid token becomes empty.
    """
    text = F.col(col) if isinstance(col, str) else col
    tokens = F.transform(F.split(text, ","), lambda t: F.trim(t).try_cast("bigint"))
    return F.filter(tokens, lambda x: x.isNotNull())
