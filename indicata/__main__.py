"""Run one named job over a folder of tables.

    python -m indicata mart_risk_scores /path/to/tables --show 20
    python -m indicata quality_report /path/to/tables --output /path/to/report
    python -m indicata --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from indicata import jobs


def available_jobs() -> dict:
    """Public functions of ``indicata.jobs`` that take (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="indicata", description="Run an indicata job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--master", help="Spark master (default: the submitted configuration, else local)")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a known job name and a data folder")
    from indicata.settings import build_session

    spark = build_session(args.master)
    df = registry[args.job](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
