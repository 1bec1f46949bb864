"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# JSON with a repeated object key is a valid document whose last value wins.
# Without this, Spark refuses such documents and the line would count as
# undecodable, so an event carrying personal data would be kept.
SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply SETTINGS; they are read when expressions are built, so call this first."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Cut a small intermediate result's lineage so that later jobs reuse it.

    With a checkpoint folder on the session (the shared folder a cluster names
    in spark.checkpoint.dir) the rows are written there, which survives the loss
    of executors; otherwise they are persisted in executor memory and disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that arrives in fewer partitions than there are task slots.

    A table stored as one or two large row groups, or a single criteria file,
    is read by one or two tasks, which would then do all the per-row parsing
    alone. An input with at least as many splits as slots, such as any real
    archive, is returned as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
