"""Removal of lines that many documents share, such as menus, notices and footers.

Two Bloom filters over all long lines tell which may occur more than once: a line goes into the
second one when the first has seen it before. Only those lines are counted exactly, by their
digest. Documents without such a line are done at once; their texts are never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, map_texts, stored

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
#: Size of each filter. The second one is sent to all executors, as 32 MB. When more than some
#: hundred million different lines fill it, more lines are counted exactly; the result is the same.
FILTER_BITS = 1 << 28
BLOCK_BITS = 1 << 18
#: Lines that a task gathers before it passes on their places in the filters.
GATHERED = 1 << 21
#: Tasks that share the documents of one line, which may occur in a third of them.
SHARES = 16
_STRIPPED = " \t\n\v\f\r"


def line_key(line: str) -> bytes | None:
    """A digest of the line without outer white space and with A-Z in lower case; none for a short line."""
    core = line.strip(_STRIPPED)
    return hashlib.blake2b(core.encode().lower(), digest_size=16).digest() if len(core) >= LEAST_CHARS else None


def long_lines(text: str) -> set[bytes]:
    return {key for line in text.split("\n") if len(line) >= LEAST_CHARS and (key := line_key(line))}


def places(keys: np.ndarray) -> np.ndarray:
    """The two bits of each key, as rows; a key is the first 8 bytes of a digest."""
    return np.stack([keys & np.uint64(FILTER_BITS - 1), (keys >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)], 1).astype(np.int64)


def _packed(bits: np.ndarray) -> bytes:
    """Sorted bits of a block as a list or as a bitmap, whichever is shorter."""
    if len(bits) * 4 < BLOCK_BITS // 8:
        return bits.astype(np.uint32).tobytes()
    block = np.zeros(BLOCK_BITS, bool)
    block[bits] = True
    return np.packbits(block).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    if len(data) < BLOCK_BITS // 8:
        return np.frombuffer(data, np.uint32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


def _task_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both filters over the lines of a task, in blocks."""

    def blocks(keys: list[bytes]) -> pa.RecordBatch:
        seen = np.sort(np.frombuffer(b"".join(keys), np.uint64)[::2])
        once, twice = (np.unique(places(k)) for k in (seen, seen[1:][seen[1:] == seen[:-1]]))
        used = np.unique(once // BLOCK_BITS)
        parts = [[bits[slice(*np.searchsorted(bits, [b * BLOCK_BITS, (b + 1) * BLOCK_BITS]))] - b * BLOCK_BITS for b in used] for bits in (once, twice)]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array([_packed(p) for p in x], pa.binary()) for x in parts)], names=["block", "once", "twice"])

    keys: list[bytes] = []
    for batch in batches:
        for text in batch.column(0):
            keys.extend(long_lines(text.as_py() or ""))
            if len(keys) >= GATHERED:
                yield blocks(keys)
                keys = []
    if keys:
        yield blocks(keys)


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter over all tasks. Rows come sorted by block, so one block at a time is in memory."""

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], names=["block", "twice"])

    current = None
    for batch in batches:
        for block, first, second in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block != current:
                if current is not None and twice.any():
                    yield done()
                current, once, twice = block, np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
            bits = _unpacked(first)
            twice[_unpacked(second)] = True
            twice[bits[once[bits]]] = True
            once[bits] = True
    if current is not None and twice.any():
        yield done()


def seen_twice(documents: DataFrame) -> Broadcast:
    """A Bloom filter of FILTER_BITS that holds every long line of more than one document."""
    parts = documents.select("text").mapInArrow(_task_filters, "block int, once binary, twice binary")
    # fewer blocks than this exist, whatever the size of the table
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merged_filters, "block int, twice binary").collect()
    bits = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in merged:
        bits[row["block"]] = np.frombuffer(row["twice"], np.uint8)
    return documents.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _suspects(repeats: Broadcast) -> Work:
    """Each text's number of lines, and its long lines that other documents may hold too."""
    bits = repeats.value

    def suspected(text: str) -> list[bytes]:
        keys = sorted(long_lines(text))
        if not keys:
            return keys
        at = places(np.frombuffer(b"".join(keys), np.uint64)[::2])
        hit = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(1)
        return [keys[i] for i in np.flatnonzero(hit)]

    return lambda texts: {"kept": texts, "n_lines": [t.count("\n") + 1 for t in texts], "suspects": [suspected(t) for t in texts]}


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, dropped = [], []
        for text, drops in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
            lines, gone = text.split("\n"), set(drops or ())
            left = [line for line in lines if len(line) < LEAST_CHARS or line_key(line) not in gone] if gone else lines
            kept.append("\n".join(left))
            dropped.append(len(lines) - len(left))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), batch.column(2), pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated lines, n_lines (before) and n_dropped of every document (doc_id, text).

    A line of at least LEAST_CHARS characters that LEAST_DOCUMENTS documents share stays only in
    the one with the largest doc_id, as often as it stands there. Lines that differ in outer white
    space or in the case of A-Z are the same. A null or empty text has one empty line. Rows that
    repeat a doc_id count as documents of their own, and all keep a line that stays in that doc_id.
    Rows with a null doc_id count as well, but keep all their lines.
    """
    repeats = seen_twice(documents)
    probe = lambda added: map_texts(documents, "doc_id", added, lambda: _suspects(repeats))
    suspects = stored(probe("suspects array<binary>").select("doc_id", F.explode("suspects").alias("line")))
    shared = suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= LEAST_DOCUMENTS)
    shared = shared.select("line", "last", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")
    drops = suspects.withColumn("share", share).join(shared, ["line", "share"]).where("doc_id < last").groupBy("doc_id").agg(F.collect_set("line").alias("drops"))
    probed = probe("kept string, n_lines long, suspects array<binary>")
    # the merge hint keeps the plan the same at every size
    touched = probed.where(F.size("suspects") > 0).select("doc_id", "kept", "n_lines").join(drops.hint("merge"), "doc_id", "left")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    untouched = probed.where(F.size("suspects") == 0).select("doc_id", F.col("kept").alias("text"), "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    return untouched.unionByName(touched.select("doc_id", "kept", "n_lines", "drops").mapInArrow(_without_lines, schema))
