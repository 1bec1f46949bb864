"""Turn raw documents into packed training sequences.

Poor text goes first, then all but one of each group of near-duplicates, then documents that
repeat benchmark items; credentials are blanked in what is left, and the result is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scrubline.llm import decontaminate, near_duplicates, packing, quality, secrets
from scrubline.llm.queries import rated_quality
from scrubline.llm.text import stored


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_sound_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    ratings = rated_quality(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_quality(docs, quality.fit_quality(quality.rated_sample(docs, ratings)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(decontaminate.is_contaminated()).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact_secrets(docs, _vocabulary("byte_bpe_50k.tiktoken"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences that hold every document."""
    return packing.pack(docs, _vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_sound_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
