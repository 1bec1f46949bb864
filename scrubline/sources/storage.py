"""Folder checks and moves through Hadoop's FileSystem, the layer Spark reads with.

Using the same file system client as Spark keeps paths on HDFS, object stores and
local disks alike, and makes renames the metadata operations they are there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return _jvm_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of `path`, e.g. `file:/tmp/x` or `hdfs://nn/x`."""
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")


def encoded_path(spark: SparkSession, path: str) -> str:
    """The URI-encoded path part, as it appears inside `_metadata.file_path`."""
    p = _jvm_path(spark, path)
    q = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p)
    return q.toUri().getRawPath().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(_jvm_path(spark, path)))


def is_within(spark: SparkSession, inner: str, outer: str) -> bool:
    """True when `inner` equals `outer` or lies below it."""
    a, b = qualified(spark, inner), qualified(spark, outer)
    return a == b or a.startswith(b + "/")


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(_jvm_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = filesystem(spark, src)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    filesystem(spark, path).delete(_jvm_path(spark, path), True)


def children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under `path`."""
    fs = filesystem(spark, path)
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(_jvm_path(spark, path))]


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, as set on the session.

    A session on one machine may do without; it gets a new temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scrubline-"))
        return scratch_root(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables")


def stored(rows: DataFrame) -> tuple[DataFrame, str]:
    """Write an intermediate table to a new shared folder; return it as read back, and the folder."""
    folder = f"{scratch_root(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), folder


def write_small(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file (a few bytes of state) at a new path."""
    out = filesystem(spark, path).create(_jvm_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by `write_small`."""
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    size = int(fs.getFileStatus(p).getLen())
    stream = fs.open(p)
    try:
        buf = spark._jvm.java.io.ByteArrayOutputStream()
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
        data = bytes(buf.toByteArray())
    finally:
        stream.close()
    return data[:size].decode("utf-8")
