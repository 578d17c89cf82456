"""Command-line runner for the daily warehouse and stream jobs.

    spark-submit --py-files lessonlake.zip -m lessonlake quiz_reports_daily --root /data/raw --dt 20230611
    python -m lessonlake page_stream_job --root /data/raw

The session gets the library defaults (UTC, AQE, RocksDB state store); cluster
settings such as ``spark.checkpoint.dir`` come from ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lessonlake.plans import sales, warehouse
from lessonlake.session import build_session
from lessonlake.streaming import pages, quiz, registrations

JOBS = {
    "member_detail_load": warehouse.member_detail_load,
    "member_wide_daily": warehouse.member_wide_daily,
    "member_reports_daily": warehouse.member_reports_daily,
    "quiz_detail_load": warehouse.quiz_detail_load,
    "quiz_wide_daily": warehouse.quiz_wide_daily,
    "quiz_reports_daily": warehouse.quiz_reports_daily,
    "sales_detail_load": warehouse.sales_detail_load,
    "sales_bucketed_load": sales.sales_bucketed_load,
    "sales_wide_daily": warehouse.sales_wide_daily,
    "register_stream_job": registrations.register_stream_job,
    "quiz_mastery_stream_job": quiz.quiz_mastery_stream_job,
    "page_stream_job": pages.page_stream_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lessonlake", description="Run a lessonlake job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the raw tables")
    parser.add_argument("--dt", help="business day yyyyMMdd (daily jobs; default: latest day present)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"lessonlake-{args.job}", master=args.master)
    job = JOBS[args.job]
    kwargs = {"dt": args.dt} if args.dt and "dt" in inspect.signature(job).parameters else {}
    rows = job(spark, args.root, **kwargs).count()
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
