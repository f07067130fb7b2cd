"""Command line: run one job over a table folder.

    python -m seatlake JOB TABLES_DIR [--out PATH] [--format parquet|csv|report] [--show N]

``JOB`` is any job of :mod:`seatlake.plans.jobs` (``python -m seatlake --list``
prints them). Without ``--out`` the first rows are shown; ``--out`` must not exist yet. ``report`` writes
headerless report files (see :mod:`seatlake.sources.sinks`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from seatlake.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m seatlake", description="Run an admission-plan job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "report"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")

    from seatlake.session import build_session
    from seatlake.sources import sinks

    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "report":
        sinks.write_report_csv(result, args.out, [c for c in result.columns if "ratio" in c or "share" in c])
    else:
        result.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
