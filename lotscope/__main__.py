"""Command line: run a named job or report over a data folder.

    python -m lotscope list
    python -m lotscope run JOB DATA_DIR [--show N] [--explain]
    python -m lotscope report JOB DATA_DIR OUT_DIR

``DATA_DIR`` holds the tables as ``<name>.parquet``.  Master, memory and the
shared checkpoint folder (``spark.checkpoint.dir``) come from the usual
``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import logging
import sys

from lotscope.plans import jobs
from lotscope.plans.reports import REPORTS
from lotscope.session import build_session, remove_scratch
from lotscope.streaming import jobs as stream_jobs

STREAM_JOBS = {
    "stream_time_trend": stream_jobs.stream_time_trend,
    "stream_segment_catalog": stream_jobs.stream_segment_catalog,
    "stream_ingest_exports": stream_jobs.stream_ingest_exports,
}


def job_table() -> dict:
    names = [n for n in dir(jobs) if not n.startswith("_")]
    table = {n: getattr(jobs, n) for n in names
             if callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__}
    table.update(STREAM_JOBS)
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotscope")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--explain", action="store_true")
    rep = sub.add_parser("report")
    rep.add_argument("job", choices=sorted(REPORTS))
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    args = parser.parse_args(argv)
    table = job_table()
    if args.cmd == "list":
        for name in sorted(table):
            print(name + ("  (report)" if name in REPORTS else ""))
        return 0
    spark = build_session()
    if args.cmd == "run":
        df = table[args.job](spark, args.data_dir)
        if args.explain:
            df.explain("formatted")
        df.show(args.show, truncate=False)
        remove_scratch(spark)
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lotscope").setLevel(logging.INFO)
    REPORTS[args.job](spark, args.data_dir, args.out_dir).show(truncate=False)
    remove_scratch(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
