"""Positions of pattern matches in texts, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match: array of (start, end, value), in code
    points with the end exclusive.  What lies between the matches gives their places."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(piece["value"].isNull(), state["out"]).otherwise(F.array_append(state["out"], span)).alias("out"))

    located = F.aggregate(F.zip_with(gaps, found, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))), start, add, lambda s: s["out"])
    return F.when(text.rlike(pattern), located).otherwise(start["out"])
