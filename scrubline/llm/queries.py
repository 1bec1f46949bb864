"""The text jobs over a folder of tables: documents, labels, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import decontaminate, filter_audit, near_duplicates, nearest, packing, pii, quality, repeated_lines, secrets, source_divergence, suffix_tree, token_rollups, toxicity
from scrubline.llm.text import fold, sampled, shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def _in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by kind as listed."""
    place = F.create_map(*(F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without a fourth of the labels so that it can be judged on them."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learned = labels.where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(toxicity.labelled_sample(documents, learned)))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rated_quality(labels: DataFrame) -> DataFrame:
    """Ratings from labels: 0 for poor text, 1 for sound but toxic text, 2 for sound and clean text; rows without a label have none."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic")).alias("grade")).dropna()


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is sound enough to keep."""
    documents = _table(spark, folder, "documents")
    return quality.score_quality(documents, quality.fit_quality(quality.rated_sample(documents, rated_quality(_table(spark, folder, "labels")))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.find_nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, of which the one with the smallest id is kept."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences with the corpus's own mixture of sources."""
    return packing.pack(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model learned without a fifth of them."""
    held_out = fold("doc_id", 5) == 1
    scored = suffix_tree.score_texts(_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether they make up a twentieth of it."""
    found = decontaminate.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language, and how many are left without repeated texts.

    One batch adds all documents, a second one withdraws the copies.
    """
    counts = token_rollups.stored_counts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    rollup = shared_folder(spark)
    token_rollups.commit_changes(token_rollups.signed_changes(None, counts), rollup, "load")
    token_rollups.commit_changes(token_rollups.repeated_texts(counts), rollup, "copies")
    everything = token_rollups.token_totals(spark, rollup, ["load"])
    left = token_rollups.token_totals(spark, rollup).withColumnsRenamed({"documents": "distinct_documents", "tokens": "distinct_tokens"})
    same = [everything[c].eqNullSafe(left[c]) for c in token_rollups.GROUPS]
    return everything.join(left, same, "left").select(*(everything[c] for c in everything.columns), *(F.coalesce(left[f"distinct_{c}"], F.lit(0)).alias(f"distinct_{c}") for c in ("documents", "tokens")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, a digest of the strict finds, and all spans."""
    documents = _table(spark, folder, "documents")
    found = pii.scan_pii(documents, pii.fit_pii(sampled(documents, pii.MAX_DOCUMENTS)))
    both = _in_order(F.concat("strict", "added"), pii.KINDS)
    return found.select("doc_id", *(_count(F.col("strict"), kind) for kind in pii.KINDS), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(both).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials: counts by known format, a digest of those, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(_count(F.col("spans"), kind) for kind in secrets.KINDS[:3]), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """For every source of every language, how far the other ones are from it, and the terms that set it apart."""
    return source_divergence.compare_all_sources(_table(spark, folder, "documents"))


def texts_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many others hold them too, and a digest of what is left."""
    left = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order in which they could run, by language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
