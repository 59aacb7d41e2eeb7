"""Run a named job from the command line.

    python -m aerolake JOB ROOT [--out PATH] [--show N] [--master URL] [--list]
    python -m aerolake landing_folder_load FOLDER --tables PATH [--strict]
    python -m aerolake landing_folder_refresh FOLDER --tables PATH [--hourly]

``ROOT`` is the catalog folder holding the feed tables.  With ``--out`` the
result is written there as Parquet; otherwise the first ``--show`` rows are
printed.  The two folder jobs read a folder of JSON files, plain or compressed, and keep
their tables under ``--tables``: the first loads bronze, the second also brings every
derived table up to date, once or every hour.  Settings such as ``spark.aerolake.warehouse.dir`` come from the usual
Spark configuration (``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import inspect

from aerolake import jobs
from aerolake.session import build_session
from aerolake.streaming import folders


FOLDER_JOBS = {"landing_folder_load": folders.landing_folder_load, "landing_folder_refresh": folders.landing_folder_refresh}


def job_names() -> list[str]:
    return sorted([*FOLDER_JOBS, *(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolake", description="Run a named aerolake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--tables")
    parser.add_argument("--strict", action="store_true", help="fail a folder load on any refused file")
    parser.add_argument("--hourly", action="store_true", help="keep refreshing from the folder every hour")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.root:
        parser.error("ROOT is required")
    if args.job in FOLDER_JOBS and not args.tables:
        parser.error("--tables is required")
    spark = build_session(args.master)
    if args.job in FOLDER_JOBS:
        option = {"strict": args.strict} if args.job == "landing_folder_load" else {"hourly": args.hourly}
        result = FOLDER_JOBS[args.job](spark, args.root, args.tables, **option)
    else:
        result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
