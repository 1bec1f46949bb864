"""Invalid lines that still carry a listed value somewhere in their text.

Erasure keeps every undecodable line, so this report finds the ones that would leak a person's
value. A line can only hold a value if it holds any short piece of it. So each value is looked up
by one piece, the one that fewest other values have, among the pieces of all invalid lines. Only
lines and values that meet there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.layout import Layout
from scrubline.operators.events import parse_events
from scrubline.operators.matching import bounded_broadcast
from scrubline.session import materialize

#: Characters of a piece. A shorter value is its own piece.
PIECE = 8


def pieces(text: Column, size: Column) -> Column:
    """Distinct pieces of a text with `size` characters; none for a shorter text."""
    places = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.array_distinct(F.coalesce(F.transform(places, lambda i: F.substr(text, i, size)), F.array().cast("array<string>")))


def rarest_pieces(values: DataFrame) -> DataFrame:
    """match_value, and the `piece` of it that fewest of the values have."""
    held = values.select("match_value", F.explode(pieces(F.col("match_value"), F.least(F.length("match_value"), F.lit(PIECE)))).alias("piece"))
    counts = held.groupBy("piece").agg(F.count("*").alias("n"))
    return held.join(counts, "piece").groupBy("match_value").agg(F.min(F.struct("n", "piece"))["piece"].alias("piece"))


def invalid_line_exposure(decoded: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    """value, file, line_no, occurrences for invalid lines containing a criterion's value."""
    counted = parse_events(lines, layout).where(~F.col("is_valid")).groupBy("value").agg(F.count("*").alias("occurrences"))
    invalid = materialize(counted.withColumn("line", F.sha2("value", 256)))
    asked = decoded.where("match_value <> ''").select("file", "line_no", "match_value")
    looked_up = materialize(rarest_pieces(asked.select("match_value").distinct()))
    sizes = [r.size for r in looked_up.select(F.length("piece").alias("size")).distinct().collect()]  # PIECE at most
    held = F.flatten(F.array(*(pieces(F.col("value"), F.lit(size)) for size in sizes))) if sizes else F.array().cast("array<string>")
    met = invalid.select("line", F.explode(held).alias("piece")).join(bounded_broadcast(looked_up), "piece").select("line", "match_value")
    found = met.join(invalid, "line").where(F.contains("value", "match_value"))
    return found.join(asked, "match_value").select("value", "file", "line_no", "occurrences")
