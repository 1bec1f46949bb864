"""The whole pipeline on the smallest tables."""

import corpus_pipeline
from scrubline.llm.text import stored


def test_stages_keep_columns_and_drop_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, folder))
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
