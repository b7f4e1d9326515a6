"""Run one job from the command line.

    python -m staffwise JOB SOURCE [--show N] [--write NAMESPACE.TABLE] [--departments NAME ...]
    python -m staffwise report_on_demand SOURCE --report flight_risk --pay-zone "Zone B" --as-of 2025-07-01
    spark-submit staffwise/__main__.py JOB SOURCE --write hr_reports.executive_summary

``JOB`` is a function of :mod:`staffwise.jobs` and ``SOURCE`` the folder of raw
exports. ``--show`` prints the first rows; ``--write`` stores the whole result as
a table (a new version, switched to after it commits). Without either, the row
count is printed. Settings such as ``spark.checkpoint.dir`` come from the
session configuration (``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def job_names() -> list[str]:
    from staffwise import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staffwise", description="Run one HR analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder of raw exports")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    parser.add_argument("--write", metavar="NAMESPACE.TABLE", help="store the result as a table")
    parser.add_argument("--departments", nargs="+", metavar="NAME", help="keep these departments, where the job can")
    parser.add_argument("--report", metavar="NAME", help="the report to run on demand")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, metavar="YYYY-MM-DD", help="report day")
    parser.add_argument("--pay-zone", metavar="ZONE")
    parser.add_argument("--lowest-rating", type=int, metavar="N")
    args = parser.parse_args(argv)

    from staffwise import jobs
    from staffwise.session import build_session
    from staffwise.sources.tables import replace_table

    job = getattr(jobs, args.job)
    choices = ("departments", "report", "as_of", "pay_zone", "lowest_rating")
    options = {name: getattr(args, name) for name in choices if getattr(args, name) is not None}
    taken = inspect.signature(job).parameters
    unknown = [] if "parameters" in taken else sorted(options.keys() - taken.keys())
    if unknown:
        parser.error(f"{args.job} does not take --{unknown[0].replace('_', '-')}")
    spark = build_session(f"staffwise-{args.job}")
    result = job(spark, args.source, **options)
    if args.write:
        namespace, _, table = args.write.partition(".")
        if not table:
            parser.error("--write needs NAMESPACE.TABLE")
        print(replace_table(result, namespace, table))
    if args.show:
        result.show(args.show, truncate=False)
    if not (args.write or args.show):
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
