"""Order-free comparison of result rows from Spark and DuckDB."""

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (1, float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, datetime.date):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, str([_norm(x) for x in v]))
    return (4, str(v))


def rows(result):
    return sorted(tuple(_norm(v) for v in r) for r in result)
