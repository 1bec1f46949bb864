"""Pack documents into training sequences whose tokens follow a mixture of sources.

Each source has a queue. Every sequence grants each source its share of tokens (deficit
round-robin): a source that is served less than its share, because its turn is too small to be
worth a cut or its queue is empty, keeps the difference and is served more later. Every input
split packs what it can at the target mixture. What its surplus sources leave over, and what it
still owes, also to sources that it has run out of, goes on to a second round over groups that hold
tokens of many splits, with the same mixture as its aim.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrubline.llm.text import stored
from scrubline.llm.word_tokenizer import shared_tokenizer

SEQUENCE = 2048
END_ID = 1
LEAST_PIECE = 256
#: Sequences' worth of tokens that a split may owe one source before it leaves the rest to the second round.
MOST_OWED = 8
GROUP_TOKENS = 8_000_000
TEXTS_AT_ONCE = 32
PIECES = "doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, owed double, ids binary"


class Packer:
    """Fills sequences from source queues. shares: wanted part of each source; owed: tokens carried over from earlier."""

    def __init__(self, shares: dict[str, float], first_sequence: int, owed: dict[str, float] | None = None) -> None:
        self.shares, self.owed = shares, defaultdict(float, owed or {})
        self.queues: dict[str, deque] = defaultdict(deque)
        self.stock: dict[str, int] = defaultdict(int)
        self.sequence, self.last_doc = first_sequence, None

    def add(self, source: str, doc: object, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.queues[source].append([doc, start, ids, doc_tokens])
        self.last_doc = doc
        self.stock[source] += len(ids)

    def _take(self, source: str, count: int, offset: int) -> Iterator[tuple]:
        """Up to count tokens from the head of a queue, as pieces."""
        queue = self.queues[source]
        self.stock[source] -= count
        self.owed[source] -= count
        while count:
            doc, start, ids, doc_tokens = queue[0]
            piece = ids[:count]
            if len(piece) == len(ids):
                queue.popleft()
            else:
                queue[0][1:3] = start + count, ids[count:]
            yield doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), doc_tokens, self.sequence, offset, source, None, None
            offset += len(piece)
            count -= len(piece)

    def fill(self, size: int = SEQUENCE) -> Iterator[tuple]:
        """One sequence of exactly size tokens; the stock must hold as many."""
        for source, share in self.shares.items():
            self.owed[source] += size * share
        room = size
        while room:
            source = max((s for s, n in self.stock.items() if n), key=lambda s: (self.owed[s], s))
            # serve what is owed, but no crumbs, and all of it before others get more than their share
            count = min(room, self.stock[source], max(int(self.owed[source]), LEAST_PIECE))
            yield from self._take(source, count, size - room)
            room -= count
        self.sequence += 1

    def in_balance(self) -> bool:
        """Whether the stock fills a sequence without a debt to an empty queue growing too large."""
        if sum(self.stock.values()) < SEQUENCE:
            return False
        return all(self.stock[s] or self.owed[s] < MOST_OWED * SEQUENCE for s in self.shares)

    def rest(self) -> Iterator[tuple]:
        """What is left in the queues, with what their source is owed; an empty queue gives a piece without tokens."""
        for source in sorted({*self.queues, *self.owed}):
            queue, owed = self.queues[source], self.owed[source]
            if owed and not queue:
                yield self.last_doc, 0, 0, None, 0, None, None, source, owed, b""
            for doc, start, ids, doc_tokens in queue:
                for at in range(0, len(ids), 32 * SEQUENCE):
                    part = ids[at : at + 32 * SEQUENCE]
                    yield doc, start + at, len(part), None, doc_tokens, None, None, source, owed, part.tobytes()
                    owed = 0.0

    def finish(self) -> Iterator[tuple]:
        """Pack everything; the last tokens fill sequences whose sizes are powers of two, so nothing is padded."""
        while left := sum(self.stock.values()):
            yield from self.fill(min(SEQUENCE, 1 << (left.bit_length() - 1)))


def source_shares(documents: DataFrame) -> dict[str, float]:
    """Each source's share of the corpus, in characters. A null source counts as one named ''."""
    rows = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    return {r["source"]: r["n"] / total for r in sorted(rows)}


def pack(documents: DataFrame, tokenizer_path: str, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of all documents (doc_id, text, source) in sequences of at most SEQUENCE tokens.

    Every document is its ids followed by END_ID; a null or empty text is END_ID alone. Columns:
    doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id, offset in the sequence, and source. shares: wanted part of each source in every
    sequence, by default its part of the corpus. All sequences are full, or a power of two long.
    """
    wanted = source_shares(documents) if shares is None else {s: n / sum(shares.values()) for s, n in shares.items()}
    spark, shipped = documents.sparkSession, documents.sparkSession.sparkContext.broadcast(wanted)
    schema = StructType.fromDDL(PIECES.format(key=documents.schema["doc_id"].dataType.simpleString()))
    columns = to_arrow_schema(schema)

    def batches_of(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for piece in pieces:
            rows.append(piece)
            size += len(piece[-1] or b"") + 64
            if size > 16_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), columns, strict=True)], schema=columns)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), columns, strict=True)], schema=columns)

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = shared_tokenizer(tokenizer_path), None

        def pieces() -> Iterator[tuple]:
            nonlocal packer
            for batch in batches:
                for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    docs, texts, sources, splits = (c.to_pylist() for c in batch.slice(begin, TEXTS_AT_ONCE).columns)
                    packer = packer or Packer(shipped.value, splits[0] << 33)
                    for i, ids in enumerate(tokenizer.encode([t or "" for t in texts])):
                        packer.add(sources[i] or "", docs[i], 0, np.append(ids, np.uint32(END_ID)), len(ids) + 1)
                    while packer.in_balance():
                        yield from packer.fill()
            if packer:
                yield from packer.rest()

        yield from batches_of(pieces())

    packed = stored(documents.select("doc_id", "text", "source", F.spark_partition_id().cast("long").alias("split")).mapInArrow(first_round, schema))
    left = packed.where("ids IS NOT NULL")
    groups = 1 + (left.agg(F.sum("length")).first()[0] or 0) // GROUP_TOKENS

    def second_round(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(shipped.value, (1 << 62) + (int(key[0]) << 33), rows.groupby("source")["owed"].sum().to_dict())
        for doc, start, ids, doc_tokens, source in rows[rows["length"] > 0].sort_values(["doc_id", "start"])[["doc_id", "start", "ids", "doc_tokens", "source"]].itertuples(index=False):
            packer.add(source, doc, start, np.frombuffer(ids, np.uint32), doc_tokens)
        return pd.DataFrame(list(packer.finish()), columns=rows.columns.drop("group"), dtype=object)

    again = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))).groupBy("group").applyInPandas(second_round, schema)
    return packed.where("ids IS NULL").unionByName(again).drop("owed", "ids")
