"""Writing lines back out as text, unchanged, into folders that must be new."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrubline.errors import SettingsError
from scrubline.sources import storage


def check_outputs(spark: SparkSession, root: str, outputs: Sequence[str | None]) -> None:
    """Refuse outputs that exist, coincide, or lie inside or around the input root."""
    given = [o for o in outputs if o]
    for out in given:
        if storage.exists(spark, out):
            raise SettingsError(f"output folder already exists: {out}")
        if storage.is_within(spark, out, root) or storage.is_within(spark, root, out):
            raise SettingsError(f"output folder overlaps the archive root: {out}")
    for i, a in enumerate(given):
        for b in given[i + 1 :]:
            if storage.is_within(spark, a, b) or storage.is_within(spark, b, a):
                raise SettingsError("output folders must be distinct and not nested")


def write_lines(lines: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the `value` column as text files into a folder that must not exist."""
    lines.select("value").write.mode("errorifexists").text(folder, compression=compression)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read back a flat folder written by `write_lines`."""
    return spark.read.text(folder, lineSep="\n")
