"""Start a stream that runs until it is stopped: ``spark-submit -m schoolscope.streaming STREAM FILES --state FOLDER``.

``FILES`` is the stage folder, with ``schools`` and ``reviews`` below it.
"""

from __future__ import annotations

import argparse
import os

from schoolscope.session import build_session
from schoolscope.streaming.ingest import ingest_review_files, ingest_school_files
from schoolscope.streaming.live_mart import LiveMart


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="schoolscope.streaming")
    parser.add_argument("stream", choices=["schools", "reviews", "mart"])
    parser.add_argument("files", help="stage folder")
    parser.add_argument("--state", required=True, help="shared folder that keeps the stream's state between runs")
    parser.add_argument("--every", type=int, default=60, help="seconds between looks for new files")
    parser.add_argument("--master", help="default: as spark-submit sets it")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    schools, reviews = (os.path.join(args.files, n) for n in ("schools", "reviews"))
    if args.stream == "mart":
        LiveMart(args.state).follow(spark, schools, reviews, args.every)
    else:
        start, files = (ingest_school_files, schools) if args.stream == "schools" else (ingest_review_files, reviews)
        start(spark, files, args.state, processing_time=f"{args.every} seconds").awaitTermination()


if __name__ == "__main__":
    main()
