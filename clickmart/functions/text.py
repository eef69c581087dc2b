"""Keyword normalisation.

Spark SQL has no Unicode compatibility normalisation, so folding full-width
forms needs Python's ``unicodedata``.  It runs as an Arrow-batched pandas UDF,
and callers apply it to distinct raw keywords only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_keyword(text: str | None) -> str | None:
    """NFKC, then lower case, then surrounding white space removed."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower().strip()


@F.pandas_udf(T.StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(fold_keyword, na_action="ignore")


def folded_keyword(col: str | Column) -> Column:
    """Column expression folding case, width and surrounding white space."""
    return _fold(F.col(col) if isinstance(col, str) else col)
