"""Token totals that follow a changing corpus without counting it again.

Totals by source, language and tokenizer are sums, so inserts, deletes and revised counts only
add signed amounts. Each batch of changes is committed once under its own name; repeating a
commit, after a lost job for instance, changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.secrets import load_vocabulary
from scrubline.llm.text import Work, map_texts, stored
from scrubline.sources.storage import delete_own, exists, rename

GROUPS = ("source", "lang", "tokenizer")
#: White space, in the sense of the pattern that splits texts, in runs that are too long for that pattern.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def token_counter(vocabulary: tiktoken.Encoding) -> Callable[[str], int]:
    """A function that counts the tokens of a text of any kind.

    The tokenizer's pattern fails on very long runs of white space. It makes one piece of such a run,
    without the last character if a word follows; that piece is therefore cut out and encoded on its own.
    """
    unsplit = tiktoken.Encoding(f"{vocabulary.name}-unsplit", pat_str="(?s).+", mergeable_ranks=vocabulary._mergeable_ranks, special_tokens={})

    def count(text: str) -> int:
        total = at = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(vocabulary.encode_ordinary(text[at : run.start()])) + len(unsplit.encode_ordinary(text[run.start() : end]))
            at = end
        return total + len(vocabulary.encode_ordinary(text[at:]))

    return count


def count_tokens(documents: DataFrame, vocabulary_path: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the name given), text_key (digest) and n_tokens of every whole text; null texts have none."""

    def start() -> Work:
        count = token_counter(load_vocabulary(vocabulary_path))
        return lambda texts: {"n_tokens": [count(t) for t in texts]}

    labelled = documents.select(F.struct("doc_id", "source", "lang", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key")).alias("row"), "text")
    return map_texts(labelled, "row", "n_tokens long", start).select("row.*", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def stored_counts(documents: DataFrame, vocabulary_path: str, tokenizer: str) -> DataFrame:
    """count_tokens, written once for the several batches that are made from it."""
    return stored(count_tokens(documents, vocabulary_path, tokenizer))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes (groups, documents, tokens) from one state of some documents to the next.

    Both hold the columns of count_tokens. Documents only in `after` are inserts, those only in
    `before` deletes, and those in both revisions, whose old amounts are taken back.
    """
    sides = [side.select(*GROUPS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("n_tokens")).alias("tokens")) for side, sign in ((before, -1), (after, 1)) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def repeated_texts(counts: DataFrame) -> DataFrame:
    """Deletes (groups, documents, tokens) of all documents but the one with the smallest id of each text.

    Copies are summed by text and group before any text's rows meet, so a text may have any number of copies.
    """
    copies = counts.groupBy("text_key", *GROUPS).agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"), F.min("doc_id").alias("first"), F.first("n_tokens").alias("each"))
    kept = copies.groupBy("text_key", "tokenizer").agg(F.min("first").alias("kept"))
    stays = F.when(F.col("first") == F.col("kept"), 1).otherwise(0)
    return (
        copies.join(kept, ["text_key", "tokenizer"])
        .select(*GROUPS, (stays - F.col("n")).cast("long").alias("documents"), (stays * F.col("each") - F.col("tokens")).alias("tokens"))
        .where("documents < 0")
    )


def commit_changes(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in `folder`; False if a batch of that name is there already.

    The sums are written aside and published by one rename, so a batch counts fully or not at all.
    """
    if not re.fullmatch("[A-Za-z0-9-]+", batch):
        raise ValueError(f"a batch's name has letters, digits and hyphens only: {batch!r}")
    spark, target = changes.sparkSession, f"{folder}/batch={batch}"
    if exists(spark, target):
        return False
    aside = f"{folder}/_unfinished-{uuid.uuid4().hex}"  # readers skip names with an underscore
    changes.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(aside)
    if exists(spark, target):
        delete_own(spark, aside)
        return False
    rename(spark, aside, target)
    return True


def token_totals(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all committed batches, or those named; groups that are empty by now are left out."""
    batches = spark.read.schema("source string, lang string, tokenizer string, documents long, tokens long, batch string").parquet(folder)
    if names is not None:
        batches = batches.where(F.col("batch").isin(list(names)))
    return batches.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
