"""Command line: the report job with the original four arguments.

    spark-submit --py-files tillpop.zip tillpop/__main__.py K H S PATH [--out FOLDER]
        [--fail-fast] [--show N]
    python -m tillpop K H S PATH ...

K is the number of partitions to load the log into (at least 1; it changes
no value), H selects top H (> 0), the full listing (0) or the two counts only
(< 0), S is a country or ``all``, PATH is a file, folder or glob of till
files.  The report and the rejected lines are written below ``--out``
(default: the shared folder); the two counts and at most ``--show`` report
lines are printed.  Report lines are streamed to the console one partition
at a time, never gathered whole on the driver.
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import SparkSession

from tillpop.plans.report import RejectedLinesError, run_report
from tillpop.session import build_session, job_dir
from tillpop.sources.logs import load_partitioned

_STRICT_INT = re.compile(r"[+-]?[0-9]+")
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


class UsageError(ValueError):
    """The arguments do not form a valid request (usage, bad_partitions, bad_top)."""


def strict_int(text: str) -> int | None:
    """The value of a strict 32-bit integer text, else None."""
    if not _STRICT_INT.fullmatch(text):
        return None
    value = int(text)
    return value if _INT_MIN <= value <= _INT_MAX else None


def parse_request(args: list[str]) -> tuple[int, int, str, str]:
    """(K, H, S, PATH) from the four positional arguments, checked in order."""
    if len(args) != 4:
        raise UsageError("usage: K H S PATH")
    k, h = strict_int(args[0]), strict_int(args[1])
    if k is None or k < 1:
        raise UsageError("bad_partitions: K must be an integer of at least 1")
    if h is None:
        raise UsageError("bad_top: H must be an integer")
    return k, h, args[2], args[3]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillpop", description=__doc__.split("\n")[0])
    parser.add_argument("request", nargs="*", help="K H S PATH")
    parser.add_argument("--out", help="output folder (default: below spark.checkpoint.dir)")
    parser.add_argument("--fail-fast", action="store_true",
                        help="end with an error, writing nothing, if any line is rejected")
    parser.add_argument("--show", type=int, help="print at most so many report lines (default: all)")
    options = parser.parse_args(argv)
    try:
        k, h, country, path = parse_request(options.request)
    except UsageError as error:
        print(error, file=sys.stderr)
        return 2
    spark = spark or build_session()
    lines = load_partitioned(spark, [p for p in path.split(",") if p], k, cache=False)
    try:
        run = run_report(lines, options.out or job_dir(spark, "report"), h=h, country=country,
                         fail_fast=options.fail_fast)
    except RejectedLinesError as error:
        print(error, file=sys.stderr)
        return 1
    shown = 0
    ordered = run.report.orderBy("section", "position", "product_id").select("line")
    for row in ordered.toLocalIterator():
        if options.show is not None and shown >= options.show:
            break
        print(row["line"])
        shown += 1
    print(f"report: {run.report_path}", file=sys.stderr)
    if run.quarantine_path:
        print(f"rejected lines: {run.quarantine_path}", file=sys.stderr)
    return 0
