"""How text filters overlap: what each removes in every order in which they could run.

Which filters a document fails does not depend on their order, so documents are counted by the
set of filters they fail. All orders are then read off the survivors of each subset of filters.
The subsets are visited in Gray-code order, one filter switched at a time.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, map_texts, stored

#: The filters, by the letter that names them: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
LEAST_WORDS = 100
COPY = 1 << FILTERS.index("E")
COUNTS = ["docs", "good", "toxic"]
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, one bit each; whether it is a copy takes the whole table."""
    raw = text.encode()
    words = raw.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 10 * len(text),
        len(raw.translate(None, _SYMBOLS)) < len(raw),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def _marks() -> Work:
    return lambda texts: {
        "mask": [failed_filters(t) for t in texts],
        "digest": [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts],
    }


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, docs, good and toxic: documents (doc_id, text, lang) by lang and set of failed filters.

    Of equal texts, all but the one with the smallest doc_id are copies; a repeated row is a copy
    too. Null texts count as empty, a null lang as ''. A document without labels (doc_id, quality,
    toxic) is neither good nor toxic.
    """
    rows = documents.select(F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part")).alias("row"), "text")
    marked = stored(map_texts(rows, "row", "mask int, digest binary", _marks).select("row.*", "mask", "digest"))
    good, toxic = (F.max((F.col(label) == 1).cast("long")).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic")))
    rated = marked.join(labels.groupBy("doc_id").agg(good, toxic), "doc_id", "left").fillna(0, ["good", "toxic"])
    cell = lambda mask, sign, at="": [F.col(f"{at}part"), mask.alias("mask"), F.lit(sign).alias("docs"), *((sign * F.col(at + c)).alias(c) for c in COUNTS[1:])]
    # Everyone counts as a copy at first. Then one document of each text moves to the cell of the originals.
    originals = rated.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first"))
    own = F.col("first.mask")
    moves = [rated.select(cell(F.col("mask").bitwiseOR(COPY), 1)), originals.select(cell(own.bitwiseOR(COPY), -1, "first.")), originals.select(cell(own, 1, "first."))]
    return moves[0].unionAll(moves[1]).unionAll(moves[2]).groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))


def survivors(masks: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """What is left of the counts under each subset of n filters.

    Each cell knows how many of the active filters it fails. Switching one filter changes the
    running total only by cells that no other active filter removes.
    """
    failing, running = np.zeros(len(masks), np.int64), counts.sum(0)
    states = np.zeros((1 << n, counts.shape[1]), np.int64)
    states[0], active = running, 0
    for turn in range(1, 1 << n):
        switched = turn & -turn
        active ^= switched
        cells = (masks & switched) > 0
        if active & switched:
            running = running - counts[cells & (failing == 0)].sum(0)
            failing[cells] += 1
        else:
            failing[cells] -= 1
            running = running + counts[cells & (failing == 0)].sum(0)
        states[active] = running
    return states


def audit_orders(cells: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters, for the cells of one part."""
    n = len(FILTERS)
    left = survivors(cells["mask"].to_numpy(), cells[COUNTS].to_numpy(np.int64), n)
    everything, rows, shapley = (1 << n) - 1, [], dict.fromkeys(range(n), 0)
    for order in permutations(range(n)):
        active = 0
        for step, i in enumerate(order, 1):
            before, after = left[active], left[active | 1 << i]
            removed, good, toxic = (before - after).tolist()
            fails = int(left[0, 0] - left[1 << i, 0])
            unique = int(left[everything ^ 1 << i, 0] - left[everything, 0])
            rows.append(("".join(FILTERS[j] for j in order), step, int(after[0]), removed, fails - removed, unique, good, toxic, i))
            shapley[i] += removed
            active |= 1 << i
    made = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "filter"])
    made["shapley"] = made.pop("filter").map(shapley)
    made.insert(0, "part", cells["part"].iloc[0])
    return made


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes at each step of each order, by language; no rows for an empty table."""
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return count_failures(documents, labels).groupBy("part").applyInPandas(audit_orders, schema)
