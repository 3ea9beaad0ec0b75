"""Run one job by name: ``spark-submit -m schoolscope JOB TABLES [--output PATH]``.

With ``--output`` the result is written as Parquet; otherwise the first rows
are shown.  Stage-folder and stream jobs take folders and run as services,
so they are started from Python (see ``schoolscope.streaming``).
"""

from __future__ import annotations

import argparse

from schoolscope.jobs import JOBS
from schoolscope.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="schoolscope")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", help="default: as spark-submit sets it")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
