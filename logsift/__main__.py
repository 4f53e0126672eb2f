"""Command line: ``python -m logsift JOB --data DIR --out DIR``.

JOB is ``activity``, ``flows``, ``requests``, ``ingest`` or ``classify`` (see
:mod:`logsift.plans.exports`); the last two go on with an earlier ``--out``. Cluster settings come from ``spark-submit``;
``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import json

from logsift.plans.exports import JOBS, run
from logsift.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logsift")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the source tables")
    parser.add_argument("--out", required=True, help="folder for the written tables: a new one, or for ingest and classify that of the last start")
    parser.add_argument("--answer-keys", default=None,
                        help="activity: folder of headerless answer-key files instead of the table")
    parser.add_argument("--captures", nargs="*", default=None,
                        help="flows: headed capture CSV files instead of the flows table")
    parser.add_argument("--capture", default=None, help="classify: the new capture; the others train the classifier")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if (args.job == "classify") != bool(args.capture):
        parser.error("--capture is needed for classify, and only there")
    spark = build_session(args.master, f"logsift-{args.job}")
    extra = {}
    if args.job == "activity" and args.answer_keys:
        extra["answer_key_dir"] = args.answer_keys
    if args.job == "flows" and args.captures:
        extra["capture_files"] = args.captures
    if args.capture:
        extra["capture"] = args.capture
    try:
        print(json.dumps(run(spark, args.job, args.data, args.out, **extra), default=str, indent=2))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
