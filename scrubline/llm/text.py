"""Helpers shared by the text jobs: bounded slices, words, and their hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrubline.operators.members import id_bitmap
from scrubline.sources.storage import scratch_root

Work = Callable[[list[str]], dict[str, Any]]
SLICE_CHARS = 4_000_000
#: Rows whose texts go to a Python worker and become strings there together.
ROWS_AT_ONCE = 992
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Bytes that are hashed together, with some 50 bytes of working memory for each.
_PIECE = 1 << 18


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Begin and end of consecutive runs of texts with about SLICE_CHARS characters; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > SLICE_CHARS:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same documents, of which Spark hands at most ROWS_AT_ONCE to a Python worker together.

    Its own limit suits rows of numbers. As many texts take up much memory, both in the executor
    and in the worker. The limit is one of the session and stays; a lower one is kept.
    """
    conf = documents.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= ROWS_AT_ONCE:
        conf.set(_BATCH_ROWS, str(ROWS_AT_ONCE))
    return documents


def map_texts(documents: DataFrame, key: str, added: str, start: Callable[[], Work]) -> DataFrame:
    """key and the columns `added` (a schema string), which the function that `start` returns makes from texts.

    `start` runs once in each task, so models and tokenizers are set up there. The function gets
    lists of whole texts of bounded size together, with null texts as empty strings, and returns
    a list or array for each added column.
    """
    schema = StructType([documents.schema[key], *StructType.fromDDL(added)])
    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for rows in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = [t or "" for t in rows.column(1).to_pylist()]
            for begin, end in slices(texts):
                made = work(texts[begin:end])
                arrays = [rows.column(0).slice(begin, end - begin), *(pa.array(made[c.name], c.type) for c in list(columns)[1:])]
                yield pa.RecordBatch.from_arrays(arrays, schema=columns)

    return in_small_batches(documents).select(key, "text").mapInArrow(run, schema)


def sampled(documents: DataFrame, max_rows: int, key: str = "doc_id") -> pd.DataFrame:
    """At most max_rows whole documents, chosen by a hash of their id, for fitting a model."""
    chosen = documents.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(max_rows).distinct()
    return documents.select(key, "text").join(F.broadcast(chosen), key).toPandas().sort_values(key).fillna({"text": ""})


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder, which all executors can reach."""
    return f"{scratch_root(spark)}/{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    folder = shared_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def rows_of(table: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of a table whose key is among `ids`, a table of one column with that name.

    A bitmap of hashed ids, which has the same size for any number of them, goes to all executors.
    So only rows that may belong to `ids` are moved. If there are so many that the bitmap is full,
    all rows are, and the result is the same.
    """
    bitmap, held = id_bitmap(ids, key)
    return table.join(bitmap, held, "left_semi").join(ids, key, "left_semi")


def fold(key: str, folds: int) -> F.Column:
    """The fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


class Taken:
    """Which characters of a text are taken by spans; a question costs as much as its span is long."""

    def __init__(self, length: int, spans: Iterable[tuple] = ()):
        self._marks = bytearray(length)
        for begin, end, *_ in spans:
            self.take(begin, end)

    def take(self, begin: int, end: int) -> None:
        self._marks[begin:end] = b"\1" * (end - begin)

    def is_free(self, begin: int, end: int) -> bool:
        return self._marks.find(1, begin, end) < 0


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def _powers(length: int, base: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in cache or len(cache[base]) < length:
        steps = np.full(max(length, 2 * _PIECE), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        cache[base] = np.cumprod(steps, dtype=np.uint64)
    return cache[base][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equal hashes mean equal values)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all white-space separated words, and each text's first position in them.

    A word's hash is a polynomial in its bytes, taken from running sums, so that no word is
    handled on its own. The second array has one entry more than there are texts.
    """
    whole = b" ".join(texts) + b" "
    lengths = np.fromiter((len(x) + 1 for x in texts), np.int64, len(texts))
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    hashes, places, at = [], [], 0
    while at < len(whole):
        end = at + _PIECE
        while end < len(whole) and not _SPACES[whole[end - 1]]:
            end += 1
        piece = np.frombuffer(whole, np.uint8, min(end, len(whole)) - at, at)
        gap = np.concatenate([[True], _SPACES[piece]])
        start, stop = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[piece] * _powers(len(piece), _BASE), dtype=np.uint64)])
        hashes.append(mix((sums[stop] - sums[start]) * _powers(len(piece), pow(_BASE, -1, 2**64))[start]))
        places.append(start + at)
        at += len(piece)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), firsts)
