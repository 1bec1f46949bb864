"""Groups of near-duplicate documents, by Jaccard similarity of their word shingles.

MinHash samples of each distinct shingle set are cut into bands; sets that share a band are
candidates. The samples are also folded into an odd sketch, a bitmap of parities: the number of
bits in which two sketches differ tells how far apart two similar sets are, so unlikely
candidates go before their shingles are compared. What remains is confirmed on the whole sets.

A band may hold very many sets. They are first compared with one of them, which joins most. Those
still apart are then compared with all others of the band in blocks, which only links leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, hash_words, map_texts, mix, rows_of, stored
from scrubline.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: Members of a band that one task compares with as many others.
BLOCK = 500
#: Shingles of a set that go into the blocks: the smallest hashes. Sets up to this size are compared whole there.
SAMPLE = 1000
#: Most bits in which sketches of a likely pair differ. A pair at SIMILARITY exceeds it once in 500,000 times, less often than it shares no band.
MOST_BITS = 96
_ODD = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLERS, _PLACES = _ODD[: BANDS * ROWS], _ODD[BANDS * ROWS :]


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Fewer words than a shingle make one; none make none."""
    hashes, firsts = hash_words([t.encode().lower() for t in texts])
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(_PLACES):
        runs += padded[i : i + len(hashes)] * factor
    runs = mix(runs)
    for begin, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(runs[begin : end + 1 - SHINGLE_WORDS])
        else:
            yield mix((hashes[begin:end] * _PLACES[: end - begin]).sum(keepdims=True, dtype=np.uint64)) if end > begin else hashes[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of BANDS * ROWS hash functions."""
    least = np.full(len(_SAMPLERS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_SAMPLERS[:, None] * shingles[None, at : at + 4096]).min(1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parities of the samples' positions in a bitmap, as 64-bit words."""
    places = mix(samples + np.arange(1, len(samples) + 1, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    parities = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parities.astype(np.uint8)).view(np.int64)


def _signatures() -> Work:
    def work(texts: list[str]) -> dict[str, list]:
        made: dict[str, list] = {"n_shingles": [], "set_key": [], "bands": [], "sketch": []}
        for shingles in shingle_sets(texts):
            samples = min_hashes(shingles)
            bands = mix((mix(samples).reshape(BANDS, ROWS) * _SAMPLERS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            made["n_shingles"].append(len(shingles))
            made["set_key"].append(np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ _ODD[0]).sum(dtype=np.uint64)]).tobytes())
            made["bands"].append(bands.view(np.int64))
            made["sketch"].append(odd_sketch(samples))
        return made

    return work


def _sets() -> Work:
    def work(texts: list[str]) -> dict[str, list]:
        found = list(shingle_sets(texts))
        return {"shingles": [s.tobytes() for s in found], "sample": [(s[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for s in found]}

    return work


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
            sizes = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)])
            yield batch.select([0, 1]).filter(pa.array(shared >= SIMILARITY * (sizes - shared), pa.bool_()))

    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(check, pairs.select("a", "b").schema)


def alike(own: np.ndarray, size: int, others: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of the other sets is similar enough to `own` by their samples, and whether that is sure.

    Samples hold the smallest hashes, so up to the end of the shorter one both are complete. The
    share of common hashes up to there is exact for whole sets. For others it must come within five
    standard deviations of SIMILARITY.
    """
    most = 2**32
    ends = np.array([min(own[-1] if size > len(own) else most, x[-1] if n > len(x) else most) for x, n in zip(others, sizes, strict=True)])
    values, starts = np.concatenate(others), np.cumsum([0, *map(len, others[:-1])])
    known = values <= np.repeat(ends, [len(x) for x in others])
    common = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
    shared = np.add.reduceat((known & common).astype(np.int64), starts)
    union = np.searchsorted(own, ends, "right") + np.add.reduceat(known.astype(np.int64), starts) - shared
    whole = ends == most
    slack = np.where(whole, 0, 5 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / np.maximum(union, 1)))
    return shared >= (SIMILARITY - slack) * union, whole


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links between members that are apart, one for each component that a member is surely linked with."""
    for batch in batches:
        for group in batch.column(0):
            values = group.values
            ids, component, size, apart, asked = (values.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            sketches = values.field(5).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(ids), -1)
            samples = [np.frombuffer(x.as_buffer(), np.uint32) for x in values.field(6)]
            targets = np.flatnonzero(~asked)
            for i in np.flatnonzero(asked):
                # two members that are both apart meet twice, and are compared once
                others = targets[(component[targets] != component[i]) & ~(apart[targets] & (ids[targets] < ids[i]))]
                others = others[np.minimum(size[i], size[others]) >= SIMILARITY * np.maximum(size[i], size[others])]
                others = others[np.bitwise_count(sketches[i] ^ sketches[others]).sum(1, dtype=int) <= MOST_BITS]
                if not len(others):
                    continue
                linked, sure = alike(samples[i], size[i], [samples[j] for j in others], size[others])
                surely = others[linked & sure]
                firsts = surely[np.unique(component[surely], return_index=True)[1]]
                open_ones = others[linked & ~sure]
                found = ids[np.concatenate([firsts, open_ones[~np.isin(component[open_ones], component[firsts])]])]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(found, ids[i])), pa.array(np.maximum(found, ids[i]))], names=["a", "b"])


def _links_apart(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Likely links (a, b) between members that share a band but no component.

    Members outside the largest component of their band are asked for; everyone in the band is
    compared with them. A block holds some of those asked for and some of the others.
    """
    known = members.join(components, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    banded = known.select(F.explode("bands").alias("band"), "doc_id", "component")
    shares = banded.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("band").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    blocks = lambda n: F.ceil(n / BLOCK)
    mixed = mixed.select("band", F.col("main.component").alias("main"), blocks(F.col("all")).alias("blocks"), blocks(F.col("all") - F.col("main.n")).alias("asked_blocks"))
    placed = banded.join(mixed, "band").withColumn("apart", F.col("component") != F.col("main"))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["band", "doc_id", "component", "apart"]
    targets = placed.select(*columns, F.lit(False).alias("asked"), own("blocks").alias("block"), every("asked_blocks").alias("asked_block"))
    asked = placed.where("apart").select(*columns, F.lit(True).alias("asked"), own("asked_blocks").alias("asked_block"), every("blocks").alias("block"))
    rows = targets.unionByName(asked).join(members.select("doc_id", "n_shingles", "sketch").join(sets.select("doc_id", "sample"), "doc_id"), "doc_id")
    row = F.struct("doc_id", "component", "n_shingles", "apart", "asked", "sketch", "sample")
    return rows.groupBy("band", "block", "asked_block").agg(F.collect_list(row).alias("rows")).select("rows").mapInArrow(_links_in_blocks, "a long, b long").distinct()


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id that links reach) of every document.

    Documents are linked from SIMILARITY on. Copies of one shingle set are one member, whatever
    their number. Texts without words, null texts included, have no shingles and no links. Rows
    that repeat a doc_id are one document; if their texts differ, it has the links of both.

    Members of a band are first compared with the smallest of them. Then all that are still apart
    are compared. A pair at SIMILARITY is missed once in some 140,000 times, because it shares no
    band or its sketches differ too much; closer pairs are missed far less often.
    """
    signed = stored(map_texts(documents, "doc_id", "n_shingles long, set_key binary, bands array<long>, sketch array<long>", _signatures))
    members = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "sketch"), "doc_id").alias("m")).select("set_key", "m.*")
    members = stored(members)
    banded = members.select(F.explode("bands").alias("band"), "doc_id")
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = stored(banded.join(hubs, "band").select("a", F.col("doc_id").alias("b")).distinct())
    sets = stored(map_texts(rows_of(documents, met.select(F.col("b").alias("doc_id")).distinct()), "doc_id", "shingles binary, sample binary", _sets))
    left, right = (members.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    near = (bits <= MOST_BITS) & (F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
    links = stored(_confirmed(met.where("a < b").join(left, "a").join(right, "b").where(near).select("a", "b"), sets))
    more = _confirmed(stored(_links_apart(members, connected_components(links), sets)), sets)
    components = connected_components(links.unionByName(more))
    grouped = members.join(components, F.col("doc_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(grouped, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
