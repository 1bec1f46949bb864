"""Score texts with a probabilistic suffix tree.

Each word is scored after the longest kept context of words before it (see word_contexts). A word that
no context knows has the probability of its own count, less a discount. The discounted part is shared
among words never seen, which a tree of letters spells: there, a state is the end of a word so far, and a
longer state is kept only where its next letters differ from those of the shorter one.

Passages that texts repeat are states too, of any length. Texts are cut into phrases after words that a
hash picks, so equal passages give equal phrases wherever they stand. A phrase that occurs at least twice
in training has the probability of its count. One that occurs once has not, so a text's own place in
training does not make it likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrubline.llm.text import hash_words, mix, slices, stored, words
from scrubline.llm.word_contexts import DISCOUNT, WordContexts
from scrubline.operators.members import ID_BITS

DEPTH = 7
#: A state needs this part of all letters, which also bounds the number of states by DEPTH / LEAST_SHARE.
LEAST_SHARE = 2e-6
LEAST_DIVERGENCE = 0.01
SMOOTHING = 5.0
#: Words with more than this part of all tokens go to every task; there can be no more than its inverse.
COMMON_SHARE = 5e-7
#: Words and contexts with at least this part of all tokens form contexts; no length has more of them than its inverse.
CONTEXT_SHARE = 1e-5
#: Words before a word that can decide on it, besides repeated phrases.
WORDS_BEFORE = 2
#: Ends each text; no word holds a space.
END = " "
END_CHANCE = 0.01
HELD_WORDS = 300_000
#: One word in so many ends a phrase.
PHRASE_WORDS = 16
_END_HASH = np.uint64(0)


@dataclass(frozen=True)
class SuffixTree:
    """By state length: sorted states and how often they occur, and sorted states with a next letter and how often that follows."""

    states: list[tuple[np.ndarray, np.ndarray]]
    followed: list[tuple[np.ndarray, np.ndarray]]


def letters_in_context(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of the words and each word's end: the seven bytes before it and itself, as one number; and the word's position.

    Words start after a line feed and end with one; there is nothing before the start.
    """
    whole = np.frombuffer(b"".join(b"\n" + w + b"\n" for w in texts), np.uint8).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(whole)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = whole.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] |= np.where(place[back:] >= back, whole[:-back] << np.uint64(8 * back), np.uint64(0))
    return keys[place > 0], owner[place > 0]


def _cut(keys: np.ndarray, length: int) -> np.ndarray:
    """A state of this length with the next letter."""
    return keys & np.uint64((1 << (8 * (length + 1))) - 1) if length < DEPTH else keys


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found))


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.zeros(len(keys))
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, values[place], 0.0)


def _letter_chances(tree: SuffixTree, keys: np.ndarray) -> np.ndarray:
    """The probability of each key's last letter after the longest kept state before it."""
    chance = np.full(len(keys), 1 / 256)
    for length, (states, followed) in enumerate(zip(tree.states, tree.followed, strict=True)):
        own = _cut(keys, length)
        seen = _look_up(states, own >> np.uint64(8))
        chance = np.where(seen > 0, (_look_up(followed, own) + SMOOTHING * chance) / (seen + SMOOTHING), chance)
    return chance


def build_tree(levels: Iterable[tuple[np.ndarray, np.ndarray]]) -> SuffixTree:
    """Keep the states whose next letters diverge from what the shorter states already say.

    levels: for each state length, sorted states with a next letter, and how often they occur.
    """
    tree, total = SuffixTree([], []), 0.0
    for length, followed in enumerate(levels):
        total = total or followed[1].sum()
        before = followed[0] >> np.uint64(8)
        states = _sums(before, followed[1])
        if length:
            share = followed[1] / _look_up(states, before)
            divergence = _sums(before, share * np.log(share / _letter_chances(tree, followed[0])))[1]
            kept = (states[1] >= LEAST_SHARE * total) & (divergence >= LEAST_DIVERGENCE)
            states = states[0][kept], states[1][kept]
            follows = _look_up(states, before) > 0
            followed = followed[0][follows], followed[1][follows]
        tree.states.append(states)
        tree.followed.append(followed)
    return tree


def spelling_scores(tree: SuffixTree, texts: list[bytes]) -> np.ndarray:
    """log10 of each word's probability by the tree alone."""
    keys, owner = letters_in_context(texts)
    distinct, place = np.unique(keys, return_inverse=True)
    return np.bincount(owner, np.log10(_letter_chances(tree, distinct))[place], len(texts))


def count_words(documents: DataFrame) -> DataFrame:
    """word and n (occurrences in rows where `learn` holds, 0 included) over whole texts. Each text ends with END."""

    def counted(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": [w.decode() for w in held], "n": list(held.values())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text, learn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = [*words(text or ""), END.encode()]
                held.update(own if learn else dict.fromkeys(own, 0))
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held.clear()
        if held:
            yield counted(held)

    return documents.select("text", "learn").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fit(vocabulary: DataFrame) -> SuffixTree:
    """Letters in context are counted on the executors; only those that can matter for a state come to the driver.

    Each word of the vocabulary counts once: the tree has to spell new words, which are like rare ones.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, _ = letters_in_context([w.encode() for w in batch["word"]])
            keys, counts = _sums(keys, np.ones(len(keys)))
            yield pd.DataFrame({"key": keys.view(np.int64), "n": counts.astype(np.int64)})

    counted = vocabulary.where((F.col("n") > 0) & (F.col("word") != END)).mapInPandas(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    masks = F.array(*(F.struct(F.lit(i).alias("length"), F.lit((1 << (8 * i + 8)) - 1 if i < DEPTH else -1).cast("long").alias("mask")) for i in range(DEPTH + 1)))
    levels = counted.select(F.inline(masks), "key", "n").groupBy("length", F.col("key").bitwiseAND(F.col("mask")).alias("key")).agg(F.sum("n").alias("n"))
    levels = stored(levels)
    total = levels.where("length = 0").agg(F.sum("n")).first()[0] or 0

    def level(length: int) -> tuple[np.ndarray, np.ndarray]:
        rows = levels.where((F.col("length") == length) & (F.col("n") >= LEAST_SHARE / 4 * total)).select("key", "n").toArrow()
        keys, counts = (rows[c].to_numpy() for c in ("key", "n"))
        order = np.argsort(keys.view(np.uint64))
        return keys.view(np.uint64)[order], counts[order].astype(float)

    # one level at a time, so that the driver never holds all of them
    return build_tree(map(level, range(DEPTH + 1)))


def cut_phrases(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases begin in the tokens of all texts (words and one end each), their hashes, and the text of each."""
    hashes, firsts = hash_words(texts)
    hashes = np.insert(hashes, firsts[1:], _END_HASH)
    begins = np.concatenate([[0], np.flatnonzero(hashes % np.uint64(PHRASE_WORDS) == 0)[:-1] + 1])
    place = np.arange(len(hashes)) - np.repeat(begins, np.diff(begins, append=len(hashes)))
    keys = np.add.reduceat(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), begins)
    ends = firsts[1:] + np.arange(1, len(texts) + 1)
    return begins, keys.view(np.int64), np.searchsorted(ends, begins, side="right")


def _tokens(texts: list[bytes], ranks: dict[bytes, int]) -> tuple[list[bytes], np.ndarray]:
    """All words and ends of some texts, and their ranks."""
    tokens = [w for t in texts for w in (*t.split(), END.encode())]
    return tokens, np.fromiter(map(ranks.get, tokens, repeat(0)), np.int64, len(tokens))


def _count_repeats(learned: DataFrame, ranks: Broadcast, contexts: WordContexts, phrases: bool) -> DataFrame:
    """kind, key and n: how often each context of the next length is followed by each word, and each phrase occurs.

    Kind 'phrases' has one row with the number of all phrases.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [(t or "").encode().lower() for t in batch.column(0).to_pylist()]
            for begin, end in slices(whole):
                found = {"context": contexts.next_keys(_tokens(whole[begin:end], ranks.value)[1])}
                if phrases:
                    found["phrase"] = cut_phrases(whole[begin:end])[1]
                    found["phrases"] = np.zeros(len(found["phrase"]), np.int64)
                for kind, keys in found.items():
                    keys, counts = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(keys), pa.string()), "key": keys, "n": counts})

    return learned.select("text").mapInArrow(run, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """ID_BITS bits, of which those are set that the keys' last bits number."""
    place = F.col("key").bitwiseAND(ID_BITS - 1)
    blocks = keys.groupBy(F.shiftright(place, 15).alias("block")).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits"))
    bits = np.zeros((ID_BITS >> 15, 4096), np.uint8)
    for block, own in blocks.toLocalIterator():
        bits[block] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores of whole texts (doc_id, text, learn), learned from the rows where `learn` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (by the suffix tree). A null or
    empty text is its end alone. Each row is scored on its own, also where a doc_id repeats.
    """
    share = documents.sparkSession.sparkContext.broadcast
    documents = documents.withColumn("learn", F.coalesce("learn", F.lit(False)))
    learned = documents.where("learn")
    vocabulary = stored(count_words(documents))
    tokens, kinds = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spelling = share(_fit(vocabulary))
    unseen = float(np.log10(DISCOUNT * kinds / tokens)) if tokens else 0.0

    is_common = (F.col("n") > COMMON_SHARE * tokens) | (F.col("word") == END)
    common = vocabulary.where(is_common).toPandas()
    common = common.iloc[np.lexsort([common["word"], -common["n"], common["word"] != END])]
    counts = common["n"].to_numpy()
    ranks = share({w.encode(): i for i, w in enumerate(common["word"], 1)})
    base = np.concatenate([[0.0], np.log10((counts + 0.5) / (tokens + 0.5 * (kinds + 1)))])
    alone = np.where(counts > 0, np.log10(np.maximum(counts - DISCOUNT, 0.1) / max(tokens, 1)), unseen + np.log10(END_CHANCE))
    least = max(2, CONTEXT_SHARE * tokens)
    contexts = WordContexts(alone, counts, max(1, int((counts >= least).sum())))
    for length in range(1, WORDS_BEFORE + 1):
        found = _count_repeats(learned, ranks, contexts, length == 1)
        found = found.where(F.col("n") >= F.when(F.col("kind") == "context", least).when(F.col("kind") == "phrase", 2).otherwise(0))
        if length == 1:
            found = repeats = stored(found)
        level = found.where("kind = 'context'").select("key", "n").toPandas().sort_values("key")
        contexts.add_level(level["key"].to_numpy(np.int64), level["n"].to_numpy(np.int64))
    contexts = share(contexts)

    repeated = repeats.where("kind = 'phrase'").select("key", "n")
    all_phrases = repeats.where("kind = 'phrases'").agg(F.sum("n")).first()[0] or 1
    phrase_mass = repeated.agg(F.sum(F.col("n") - DISCOUNT)).first()[0] or 0.0
    # the probability that a phrase is none of the repeated ones
    fresh = float(np.log10(1 - phrase_mass / all_phrases))
    maybe = share(_bitmap(repeated))

    # rows have numbers of their own, so that a repeated doc_id is no trouble
    numbered = documents.select(F.monotonically_increasing_id().alias("number"), "doc_id", "learn", "text")
    schema = StructType([*numbered.schema.fields[:2], *StructType.fromDDL("phrase long, word string, tokens long, known long, base double, score double")])
    columns = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, one for each of its phrases that may be repeated, and one for each word without a rank."""
        for batch in batches:
            whole, learns = [(t or "").encode().lower() for t in batch.column("text").to_pylist()], np.array(batch.column("learn").to_pylist())
            for begin, end in slices(whole):
                texts = whole[begin:end]
                tokens, own = _tokens(texts, ranks.value)
                score = contexts.value.score(own)
                begins, keys, owner = cut_phrases(texts)
                place = keys & (ID_BITS - 1)
                is_open = maybe.value[place >> 3] >> (place & 7) & 1 > 0
                scores = np.add.reduceat(score, begins)
                firsts = begins[np.searchsorted(owner, np.arange(len(texts)))]
                rare = np.flatnonzero(own == 0)
                phrase = np.searchsorted(begins, rare, side="right") - 1
                # only texts outside training can hold words that it lacks
                spelled, new = np.zeros(len(rare)), np.flatnonzero(~learns[begin:end][owner[phrase]])
                kinds_of = {w: i for i, w in enumerate(dict.fromkeys(tokens[i] for i in rare[new]))}
                if kinds_of:
                    spelled[new] = spelling_scores(spelling.value, list(kinds_of))[[kinds_of[tokens[i]] for i in rare[new]]]

                def rows(text: np.ndarray, **given: object) -> pa.RecordBatch:
                    made = {"number": batch.column("number").take(pa.array(text + begin))} | given
                    return pa.RecordBatch.from_arrays([pa.array(made[c.name], c.type) if c.name in made else pa.nulls(len(text), c.type) for c in columns], schema=columns)

                yield rows(
                    np.arange(len(texts)), doc_id=batch.column("doc_id").slice(begin, end - begin),
                    tokens=np.diff(firsts, append=len(tokens)), known=np.add.reduceat((own > 0).astype(np.int64), firsts),
                    base=np.add.reduceat(base[own], firsts), score=np.bincount(owner, np.where(is_open, 0, scores + fresh), len(texts)),
                )
                yield rows(owner[is_open], phrase=keys[is_open], score=scores[is_open])
                yield rows(owner[phrase], phrase=pa.array(keys[phrase], mask=~is_open[phrase]), word=[tokens[i].decode() for i in rare], score=spelled)

    parts = stored(numbered.mapInArrow(run, schema).withColumn("word", F.when(F.col("word").isNotNull(), F.xxhash64("word"))))
    # tables that grow with the corpus are joined, never broadcast
    is_repeated, is_word = F.col("n").isNotNull(), F.col("word").isNotNull()
    phrase = F.when(is_repeated, F.log10((F.col("n") - DISCOUNT) / all_phrases)).otherwise(F.col("score") + fresh)
    settled = parts.where("phrase IS NOT NULL").join(repeated.withColumnRenamed("key", "phrase").hint("merge"), "phrase", "left")
    settled = settled.withColumn("score", F.when(~is_word, phrase).when(~is_repeated, F.col("score"))).drop("n", "phrase")
    settled = parts.where("phrase IS NULL").drop("phrase").unionByName(settled)
    rare = settled.where(is_word).select("number", "word", "score").join(vocabulary.where(~is_common).select(F.xxhash64("word").alias("word"), "n").hint("merge"), "word")
    alone = F.when(F.col("n") > 0, F.log10((F.col("n") - DISCOUNT) / max(tokens, 1))).otherwise(F.col("score") + unseen + float(np.log10(1 - END_CHANCE)))
    rare = rare.select(
        "number", (F.col("n") > 0).cast("long").alias("known"),
        F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (kinds + 1))).alias("base"), F.when(F.col("score").isNotNull(), alone).alias("score"),
    )
    return settled.where(~is_word).drop("word").unionByName(rare, allowMissingColumns=True).groupBy("number").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    ).drop("number")
