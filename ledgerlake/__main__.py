"""Run one job over a warehouse folder and store its result as Parquet.

    python -m ledgerlake JOB TABLES_DIR OUTPUT [--mode overwrite|append|error] [--master URL]

JOB is any job of `ledgerlake.jobs` (see `--help` for the list). On a cluster, submit this
module with spark-submit and leave `--master` unset.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake import jobs
from ledgerlake.session import build_session


def job_names() -> list[str]:
    """Public job functions of `ledgerlake.jobs` taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="one of: " + ", ".join(job_names()))
    parser.add_argument("tables_dir", help="folder holding the warehouse's <table>.parquet datasets")
    parser.add_argument("output", help="where to store the job's result as Parquet")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    parser.add_argument("--master", default=None, help="Spark master URL, for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerlake-{args.job}", master=args.master)
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
