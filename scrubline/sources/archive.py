"""Reading an archive: a folder tree of text files, one event per line.

Every file at any depth counts: `run=<id>` folders, plain subfolders and files
at the top level alike. Recursive listing also stops Spark from turning
`run=<id>` into a partition column. As everywhere in Spark, names starting with
`_` or `.` are treated as hidden and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources import storage


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """value: each line of every file below `root`, without its line end.

    Only a line feed ends a line; a carriage return is part of it.
    """
    return spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")


def relative_path(spark: SparkSession, root: str) -> Column:
    """Path of a row's file relative to `root`, decoded; for use on `read_archive` rows."""
    prefix = storage.encoded_path(spark, root) + "/"
    encoded = F.col("_metadata.file_path")
    start = F.locate(prefix, encoded) + F.lit(len(prefix))
    rel = encoded.substr(start, F.lit(1 << 30))
    # Hadoop percent-encodes only what a URI needs; a literal '+' is kept as is.
    return F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))


def folder_of(path: Column) -> Column:
    """The folder part of a relative path: all but the last segment, '' at the root."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def read_archive_with_paths(spark: SparkSession, root: str) -> DataFrame:
    """path (relative to `root`), folder and value of every archive line."""
    lines = read_archive(spark, root)
    with_path = lines.select(relative_path(spark, root).alias("path"), "value")
    return with_path.select("path", folder_of(F.col("path")).alias("folder"), "value")
