"""Reading criteria files as numbered raw lines.

Lines are kept as text, blank and broken ones included, so that validation can
report each by file and line number. Spark's text reader has no line numbers,
so they are rebuilt from the scan itself: rows of one file block arrive in file
order within one task, and a block's first line number is the number of lines
in the earlier blocks of its file. No file is ever read whole by one task.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.sources import storage


def read_criteria_files(spark: SparkSession, files: Sequence[str], base: str | None = None) -> DataFrame:
    """file, line_no (from 1) and value of every line of the named files.

    `file` is the name as given; with `base`, names are relative to it. A name
    that does not exist fails the read.
    """
    if not files:
        return spark.createDataFrame([], "file string, line_no bigint, value string")
    names = list(dict.fromkeys(files))
    paths = [posixpath.join(base, n) if base else n for n in names]
    lookup = spark.createDataFrame(
        [(storage.encoded_path(spark, p), n) for p, n in zip(paths, names)], "encoded string, file string"
    )
    raw = spark.read.text(paths, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_path", "block_start", "first_id", F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before")
    )
    numbered = raw.join(F.broadcast(blocks), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "value",
    )
    with_names = numbered.withColumn("encoded", F.regexp_replace("file_path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", ""))
    return with_names.join(F.broadcast(lookup), "encoded").select("file", "line_no", "value")


def criteria_from_table(table: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """file, line_no, value rows of a criteria table, limited to `files` when given."""
    rows = table.select("file", "line_no", "value")
    if files is not None:
        rows = rows.where(F.col("file").isin(list(files)))
    return rows.dropDuplicates(["file", "line_no"])
