"""Command line: ``python -m contrail.plans --job NAME --tables DIR --output DIR``.

Runs one named batch job over a folder of tables and writes its result as
parquet.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from contrail.plans import jobs
from contrail.session import build_session


def job_names() -> list[str]:
    """Public functions of ``plans.jobs`` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run one batch flight-analytics job.")
    p.add_argument("--job", help="job name (see --list)")
    p.add_argument("--tables", help="folder holding <table>.parquet inputs")
    p.add_argument("--output", help="folder to write the result to, as parquet")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not (args.job and args.tables and args.output):
        p.error("--job, --tables and --output are required")
    if args.job not in job_names():
        p.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"contrail-{args.job}")
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
