"""How the sources of a language differ in their words.

Each source is a vector of term counts, and each pair of sources is compared over all terms. A
vector becomes a segment tree whose equal subtrees are one node, wherever they stand and whichever
source they come from. Two trees are walked together from their roots: at every depth, equal pairs
of nodes are merged and carry the number of their places, so each pair is priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.text import stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
#: Terms of a language that one task compares at once.
BLOCK_TERMS = 1 << 12
#: Different terms that a task counts before it passes them on.
GATHERED = 1 << 20
#: Every byte outside words becomes a space and A-Z lower case; other alphabets lie above the ASCII bytes.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The runs of letters of a text; everything beyond ASCII counts as a letter."""
    return text.encode().translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, count and number of documents, added up within a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, documents) in counts.items():
            names, n = list(found), len(found)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array([t.decode() for t in names], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([found[t] for t in names], pa.int64()), pa.array([documents[t] for t in names], pa.int64())], names=["lang", "source", "term", "n", "documents"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            found, documents = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            words = terms(text.as_py())
            found.update(words)
            documents.update(set(words))
        if sum(len(found) for found, _ in counts.values()) > GATHERED:
            yield from flushed()
    yield from flushed()


def common_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term and count n of the terms that occur in LEAST_DOCUMENTS documents of their language."""
    counted = documents.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # one shuffle serves the sums by source and the number of documents over all sources
    by_term = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    total = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return by_term.withColumn("total", total).where(F.col("total") >= LEAST_DOCUMENTS).select("lang", "source", "term", "n")


class SharedTrees:
    """Segment trees over rows of counts, one tree a row, with equal subtrees stored once.

    The nodes of the lowest level are the different counts; those above are pairs of nodes below.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        self.leaves, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1), return_inverse=True)
        self.levels: list[np.ndarray] = []
        nodes = nodes.reshape(len(counts), width)
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2]
            made, nodes = np.unique(pairs, return_inverse=True)
            nodes = nodes.reshape(pairs.shape)
            self.levels.append(np.stack([made >> 32, made & 0xFFFFFFFF]))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, first: int) -> tuple[np.ndarray, ...]:
        """Walk tree `first` with each later one: the later tree, both leaves, and their number of places."""
        other = np.arange(first + 1, len(self.roots))
        a, b, places = np.full(len(other), self.roots[first]), self.roots[other], np.ones(len(other), np.int64)
        for children in reversed(self.levels):
            a, b, other, places = children[:, a].reshape(-1), children[:, b].reshape(-1), np.tile(other, 2), np.tile(places, 2)
            order = np.lexsort((b, a, other))
            a, b, other, places = a[order], b[order], other[order], places[order]
            new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (other[1:] != other[:-1])]))
            a, b, other, places = a[new], b[new], other[new], np.add.reduceat(places, new)
        return other, a, b, places


def shares(counts: np.ndarray, total: int, terms_kept: int) -> np.ndarray:
    """Smoothed shares of the counts among all terms, as whole numbers above 0 on a scale of SCALE."""
    return np.array([1 + SCALE * (int(n) + 1) // (total + terms_kept) for n in counts], np.int64)


def gains(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_sources(key: tuple, counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources over a block of terms, and the terms that set each source apart."""
    groups = groups.sort_values("source", ignore_index=True)
    place = {source: i for i, source in enumerate(groups["source"])}
    names, column = np.unique(counts["term"].to_numpy(object), return_inverse=True)
    table = np.zeros((len(groups), len(names)), np.int64)
    table[counts["source"].map(place).to_numpy(np.int64), column] = counts["n"]
    whole = table.sum(0)
    # terms of like frequency side by side have more subtrees in common
    order = np.argsort(whole, kind="stable")
    table, whole, names = table[:, order], whole[order], names[order]
    kept, in_lang = int(groups["kept"].iloc[0]), int(groups["n"].sum())
    rows: list[tuple] = []
    if kept:
        different, at = np.unique(whole, return_inverse=True)
        q = shares(different, in_lang, kept)[at]
        for source, total, own in zip(groups["source"], groups["n"], table, strict=True):
            used = np.flatnonzero(own)
            different, at = np.unique(own[used], return_inverse=True)
            p = shares(different, int(total), kept)[at]
            above = p > q[used]
            value, item = gains(p[above], q[used][above]), names[used][above]
            best = np.lexsort((item.astype(str), -value))[:TOP_TERMS]
            rows.extend((source, "term", item[i], int(value[i])) for i in best)
    sums = np.zeros((len(groups), len(groups)), np.int64)
    if len(names):
        trees = SharedTrees(table)
        # a place beyond the last term holds -1, which has no share
        priced = np.stack([shares(trees.leaves, int(total), kept) for total in groups["n"]])
        for i in range(len(groups) - 1):
            other, a, b, places = trees.leaf_pairs(i)
            real = trees.leaves[a] >= 0
            other, p, q, places = other[real], priced[i][a[real]], priced[other[real], b[real]], places[real]
            np.add.at(sums[i], other, gains(p, q) * places)
            np.add.at(sums[:, i], other, gains(q, p) * places)
    rows.extend((a, "pair", b, int(sums[i, j])) for a, i in place.items() for b, j in place.items() if i != j)
    made = pd.DataFrame(rows, columns=["source", "part", "item", "value"])
    made.insert(0, "lang", key[0])
    return made


def compare_all_sources(documents: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank of documents (text, lang, source); nulls count as ''.

    Part 'pair' lists every other source of the language, the most different first. Part 'term'
    lists the TOP_TERMS terms that are most over-represented in the source. Terms in fewer than
    LEAST_DOCUMENTS documents of a language don't count. A source without terms takes part with
    zero counts. Ties go to the smaller item.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(common_terms(texts))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kept"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    blocks = max(1, -(-counts.select("lang", "term").distinct().count() // BLOCK_TERMS))
    placed = counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(compare_sources, "lang string, source string, part string, item string, value long")
    found = stored(found)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    best = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(best)
