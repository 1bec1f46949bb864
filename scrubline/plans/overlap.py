"""Criteria lines of different request files that hit the same archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.operators.matching import CompiledCriteria
from scrubline.session import materialize


def criteria_overlap(compiled: CompiledCriteria, lines: DataFrame) -> DataFrame:
    """One row for each pair of criteria lines from different files with a common hit.

    Columns: file_a, line_no_a, file_b, line_no_b, same_selector, shared_lines, hit_lines_a and
    hit_lines_b. Archive lines are first counted by the set of criteria that hit them. Pairs are
    formed within those few sets, so a criterion that hits a tenth of the archive costs no more
    than others. Criteria that are told more than once are told apart only at the end.
    """
    sets = compiled.hit_lines(lines).groupBy("hits").agg(F.sum("occurrences").alias("n"))
    first = sets.select("hits", "n", F.explode("hits").alias("a"))
    pairs = first.select("n", "a", F.explode(F.filter("hits", lambda b: b >= F.col("a"))).alias("b"))
    shared = materialize(pairs.groupBy("a", "b").agg(F.sum("n").alias("shared_lines")))
    totals = shared.where("a = b").select(F.col("a").alias("hit"), F.col("shared_lines").alias("hit_lines"))
    asked = compiled.lines.select("file", "line_no", F.struct("sel_id", F.col("match_value").alias("text")).alias("hit")).join(totals, "hit")
    side = lambda x: asked.select(F.col("hit").alias(x), F.struct("file", "line_no", "hit_lines").alias(f"line_{x}"))
    met = shared.join(side("a"), "a").join(side("b"), "b")
    # two lines with the same criterion meet in both orders, others in one
    met = met.where("line_a.file < line_b.file or (a <> b and line_a.file > line_b.file)")
    least, most = F.least("line_a", "line_b"), F.greatest("line_a", "line_b")
    names = [("file", least, "file_a"), ("line_no", least, "line_no_a"), ("file", most, "file_b"), ("line_no", most, "line_no_b")]
    return met.select(
        *(side[c].alias(n) for c, side, n in names),
        (F.col("a.sel_id") == F.col("b.sel_id")).alias("same_selector"),
        "shared_lines",
        least["hit_lines"].alias("hit_lines_a"),
        most["hit_lines"].alias("hit_lines_b"),
    )
