"""Run one job from the command line (also under ``spark-submit``).

    python -m clickmart category_top10_report --root /data/tables --param task_id=run-42
    python -m clickmart page_conversion_by_day --root /data/tables --out /data/reports/conversion

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickmart.plans import actions_jobs, ad_jobs, nightly, product_jobs, purchase_jobs, session_jobs, stream_jobs, warehouse_jobs
from clickmart.session import build_session

MODULES = (actions_jobs, session_jobs, product_jobs, ad_jobs, purchase_jobs, warehouse_jobs, stream_jobs, nightly)


def jobs() -> dict:
    """Every job ``name -> function(spark, root, **params)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


LISTS = {"city_ids", "professionals"}


def parameter(job, name: str, text: str):
    """A parameter as the job expects it: texts stay as typed, lists are split at commas."""
    if text.lower() in ("none", "null"):
        return None
    if name in LISTS:
        return [part.strip() for part in text.split(",") if part.strip()]
    known = inspect.signature(job).parameters.get(name)
    if known is not None and "str" in str(known.annotation):
        return text
    return _value(text)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="clickmart", description="Run one clickmart job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key.strip()] = parameter(registry[args.job], key.strip(), value.strip())
    spark = build_session(f"clickmart-{args.job}", master=args.master)
    result = registry[args.job](spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
