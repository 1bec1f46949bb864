"""Run an erasure as a submitted job.

    spark-submit scrubline/submit.py --removal-criteria requests/batch-17.jsonl \\
        --input-directory /data/archive --non-matching-output-directory /data/archive-erased \\
        --maximum-matching-proportion 0.01

The exit status is 0 after a successful run, 2 after a wrong option and 1 after any other failure.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scrubline.errors import ErasureError
from scrubline.functions.layout import Layout
from scrubline.operators.criteria import CRITERIA_SCHEMA
from scrubline.operators.guard import check_limit
from scrubline.plans.erase import erase
from scrubline.sources.criteria import read_criteria_files

#: Spark setting that names the layout table, for clusters whose events all have one layout.
LAYOUT_SETTING = "spark.scrubline.eventLayout"


def _proportion(text: str) -> float:
    try:
        return check_limit(float(text))
    except ErasureError as wrong:
        raise argparse.ArgumentTypeError(str(wrong)) from None


def parse_options(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """Options of a run; a wrong, unknown or missing one ends the program before a session starts."""
    options = argparse.ArgumentParser(description="Erase people's lines from an event archive.", allow_abbrev=False)
    options.add_argument("--removal-criteria", nargs="+", required=True, metavar="FILE", help="files of criteria lines")
    options.add_argument("--input-directory", required=True, metavar="FOLDER", help="the archive, at any depth of folders")
    options.add_argument("--non-matching-output-directory", required=True, metavar="FOLDER", help="new folder for the lines that stay")
    options.add_argument("--maximum-matching-proportion", required=True, type=_proportion, metavar="SHARE", help="stop if this share of lines or more would go")
    options.add_argument("--matching-output-directory", metavar="FOLDER", help="new folder for the lines that go; dropped without it")
    options.add_argument("--criteria-schema", nargs="+", default=[CRITERIA_SCHEMA], metavar="KEY", help="schema keys that criteria lines may declare")
    options.add_argument("--event-layout", metavar="TABLE", help=f"Parquet table of the event fields; else the one that {LAYOUT_SETTING} names")
    return options.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> int:
    options = parse_options(arguments)
    spark = SparkSession.builder.appName("scrubline").getOrCreate()
    layout = options.event_layout or spark.conf.get(LAYOUT_SETTING, None)
    if not layout:
        print(f"name the layout table with --event-layout or {LAYOUT_SETTING}", file=sys.stderr)
        return 2
    try:
        result = erase(
            spark,
            read_criteria_files(spark, options.removal_criteria),
            options.input_directory,
            options.non_matching_output_directory,
            options.maximum_matching_proportion,
            Layout.from_table(spark.read.parquet(layout)),
            removed_dir=options.matching_output_directory,
            criteria_schema=options.criteria_schema,
        )
    except ErasureError as failure:
        print(failure, file=sys.stderr)
        return 1
    print(f"removed {result.verdict.matched_lines} of {result.verdict.total_lines} lines")
    return 0


if __name__ == "__main__":
    sys.exit(main())
