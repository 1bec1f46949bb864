"""Nearest vectors by multi-index hashing.

A rotation learned from the data turns each vector into a short binary code that keeps near
vectors near. Codes are cut into substrings, each with an index of its own: two codes within a
radius must nearly agree in some substring, so probing the keys close to the query's own in
every index finds all codes within that radius. Those are ranked by their original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING = 8
MAX_SAMPLE = 20_000
BLOCK = 8192


@dataclass(frozen=True)
class BinaryCodes:
    """Codes are the signs of the rotated, centred unit vectors; radius: how many bits true neighbours differ in."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """One byte for each substring of a vector's code."""
        return np.packbits((unit - self.centre) @ self.rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit_codes(sample: np.ndarray, k: int, recall: float = 0.97, turns: int = 30) -> BinaryCodes:
    """Rotate principal axes until signs lose least (iterative quantization); take the radius from the sample's own neighbours."""
    unit = _unit(sample)
    centre = unit.mean(0)
    axes = np.linalg.svd((unit - centre).T @ (unit - centre))[0]
    flat = (unit - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    codes = BinaryCodes(centre, axes @ turn, 0)
    bits = codes.encode(unit)
    apart = []
    for i in range(0, len(unit), max(1, len(unit) // 200)):
        nearest = np.argsort(-(unit @ unit[i]), kind="stable")[: k + 1]
        apart += np.bitwise_count(bits[nearest] ^ bits[i]).sum(1, dtype=int).tolist()
    return BinaryCodes(centre, codes.rotation, int(np.quantile(apart, recall, method="higher")))


class SubstringIndexes:
    """For each substring of some codes, which of them have a given key."""

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self.codes, self.radius = codes, radius
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.array([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])
        # within the radius, some substring differs in no more than its even part of it
        most = min(radius // codes.shape[1], SUBSTRING)
        self.changes = np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(SUBSTRING), n)])

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """All rows whose code differs from this one in at most `radius` bits."""
        found = np.zeros(len(self.codes), bool)
        for key, rows, starts in zip(code, self.rows, self.starts, strict=True):
            for probe in (self.changes ^ int(key)).tolist():
                found[rows[starts[probe] : starts[probe + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=int) <= self.radius]


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of each query's k nearest vectors but itself.

    Both tables hold vec_id and embedding; queries are among the vectors. Ties go to the smaller
    vec_id. Vectors that are null, zero or of another length than most, or that hold null or
    non-finite numbers, take no part. Equal vectors are searched for, and compared, once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id IS NOT NULL")
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("embedding", lambda x: x != 0))

    sizes = usable(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    vectors, queries = (usable(x).where(F.size("embedding") == size) for x in (vectors, queries))
    # of equal vectors, only the smallest ids can be among the nearest
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = vectors.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE).toPandas()
    if sample.empty:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    shipped = vectors.sparkSession.sparkContext.broadcast(fit_codes(np.stack(sample["embedding"]), k))
    blocks, query_blocks = (1 + rows.count() // BLOCK for rows in (distinct, asked))

    def search(there: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(there) and len(here):
            own, wanted = np.stack(there["embedding"]), np.stack(here["embedding"])
            codes, norms = shipped.value, np.sqrt((own * own).sum(1))
            index = SubstringIndexes(codes.encode(_unit(own)), codes.radius)
            for query, vector, code in zip(here["query"], wanted, codes.encode(_unit(wanted)), strict=True):
                rows = index.within_radius(code)
                rows = rows if len(rows) > k else np.arange(len(own))
                scores = (own[rows] * vector).sum(1) / (norms[rows] * np.sqrt((vector * vector).sum()))
                least = np.partition(scores, -k - 1)[-k - 1] if len(rows) > k else -np.inf
                best = [(-s, i) for s, row in zip(scores, rows, strict=True) if s >= least for i in there["ids"].iat[row]]
                found += [(query, i, -s) for s, i in sorted(best)[: k + 1]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"])

    # every block of vectors meets every block of queries once
    spread = lambda rows, own, n, other, m: rows.withColumn(own, F.pmod(F.xxhash64("embedding"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>")))
    pairs = spread(distinct, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block").cogroup(spread(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block"))
    found = pairs.applyInPandas(search, "query long, vec_id long, score double")
    order = lambda column: Window.partitionBy(column).orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(order("query"))).where(F.col("n") <= k + 1).drop("n")
    named = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", "query")
    return named.join(found, "query").where("query_id <> vec_id").select("query_id", F.row_number().over(order("query_id")).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
