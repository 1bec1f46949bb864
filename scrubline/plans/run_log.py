"""A table of all erasure runs, successful or not, that only grows.

Each run is one small file in the log's folder, so earlier rows are never rewritten. Its name holds
the run's number, and creating it fails if another run took that number meanwhile.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.errors import GuardTripped
from scrubline.functions.layout import Layout
from scrubline.operators.criteria import CRITERIA_SCHEMA
from scrubline.plans.erase import ErasureResult, erase
from scrubline.sources import storage
from scrubline.sources.criteria import read_criteria_files

LOG_SCHEMA = (
    "run_no bigint, criteria array<struct<file: string, lines: bigint>>, max_proportion double, total_lines bigint, "
    "invalid_lines bigint, removed_lines bigint, proportion double, passed boolean, retained_folder string, removed_folder string"
)


def append_run(spark: SparkSession, log_dir: str, row: dict) -> int:
    """Add one run to the log and return its number."""
    storage.mkdirs(spark, log_dir)
    number = len(storage.children(spark, log_dir))
    while True:
        number += 1
        path = f"{log_dir}/run-{number:09}.json"
        if storage.exists(spark, path):
            continue
        try:
            storage.write_small(spark, path, json.dumps({"run_no": number, **row}, ensure_ascii=False) + "\n")
            return number
        except Py4JJavaError:
            if not storage.exists(spark, path):
                raise


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row for each run. A run whose file was cut short has none."""
    return spark.read.schema(LOG_SCHEMA).json(log_dir).where("run_no is not null")


def _file_sizes(spark: SparkSession, files: Sequence[str], base: str | None) -> list[dict]:
    """Each criteria file once, with its number of lines; null for a file that is not there."""
    names = sorted(set(files))
    there = [n for n in names if storage.exists(spark, f"{base}/{n}" if base else n)]
    counted = {r.file: r.n for r in read_criteria_files(spark, there, base).groupBy("file").agg(F.count("*").alias("n")).collect()}
    return [{"file": n, "lines": counted.get(n, 0) if n in there else None} for n in names]


def logged_erase(
    spark: SparkSession,
    log_dir: str,
    criteria_files: Sequence[str],
    archive_root: str,
    retained_dir: str,
    max_proportion: float,
    layout: Layout,
    removed_dir: str | None = None,
    criteria_base: str | None = None,
    criteria_schema: str | Sequence[str] = CRITERIA_SCHEMA,
) -> ErasureResult:
    """Run `erase` with the criteria files and log the run, also when it fails; then raise what `erase` raises.

    Line counts are null when the run failed for another reason than the guard, such as a bad
    criteria line. The log names files and folders, never a value of the criteria.
    """
    result = None
    try:
        lines = read_criteria_files(spark, criteria_files, criteria_base)
        result = erase(spark, lines, archive_root, retained_dir, max_proportion, layout, removed_dir, raise_on_trip=False, criteria_schema=criteria_schema)
    finally:
        v = result and result.verdict
        counts = {} if v is None else {"total_lines": v.total_lines, "invalid_lines": v.invalid_lines, "removed_lines": v.matched_lines, "proportion": v.proportion, "passed": v.passed}
        folders = {"retained_folder": result.retained_dir, "removed_folder": result.removed_dir} if result else {}
        append_run(spark, log_dir, {"criteria": _file_sizes(spark, criteria_files, criteria_base), "max_proportion": float(max_proportion), **counts, **folders})
    if not result.written:
        raise GuardTripped(v.matched_lines, v.total_lines, v.proportion, v.max_proportion)
    return result
