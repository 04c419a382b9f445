"""Run one named job against a folder of raw tables.

    python -m tillroll list
    python -m tillroll top_products_by_revenue /data/retail --show 20
    python -m tillroll warehouse_refresh /data/retail --master yarn

Load and streaming jobs store their tables under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import runs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(runs).items()
        if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == runs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding invoice_lines, landing_csv and landing_files")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (getattr(runs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from 'list' and a folder")
    from tillroll.session import build_session

    spark = build_session(args.master or "local[*]")
    getattr(runs, args.job)(spark, args.folder).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
