"""Durable tables below the shared working folder.

Everything a job persists lives under ``<spark.checkpoint.dir>/clickforge``:
the numbered timeline, the feature store, search ledgers, written
submissions and stream checkpoints. A table counts as present only once its
write has committed (``_SUCCESS``), so an interrupted job leaves nothing that
a rerun would mistake for a result.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickforge.session import checkpoint_dir


def _key(*parts: object) -> str:
    return hashlib.sha1("\n".join(map(str, parts)).encode()).hexdigest()[:12]


def input_state(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Name, time of change, bytes and number of files of each table in a folder."""
    fs, folder = _fs(spark, data_dir)
    found = []
    for entry in fs.listStatus(folder):
        path, size, files = entry.getPath(), entry.getLen(), 1
        if entry.isDirectory():
            inside = fs.getContentSummary(path)
            size, files = inside.getLength(), inside.getFileCount()
        found.append((path.getName(), entry.getModificationTime(), size, files))
    return sorted(found)


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where results derived from ``data_dir`` are kept. The folder changes
    with the input files, so results of older rows are never taken for current
    ones."""
    return "/".join([f"{checkpoint_dir(spark)}/clickforge/{_key(data_dir.rstrip('/'), *input_state(spark, data_dir))}", *parts])


def stream_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a stream over ``data_dir`` keeps its progress; stays the same while files arrive."""
    return "/".join([f"{checkpoint_dir(spark)}/clickforge/{_key(data_dir.rstrip('/'))}", "streams", *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, the last changed one last."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [(st.getModificationTime(), st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory()]
    return [name for _, name in sorted(found)]


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` (overwrite, never append)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_build(spark: SparkSession, path: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Read the committed table at ``path``, building and writing it first
    when it is absent. Later jobs then share one persisted result (and its
    row ids) instead of recomputing it."""
    if not committed(spark, path):
        write_table(build(), path, partition_by)
    return spark.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the shared working
    folder and read it back, so that later jobs start from its rows."""
    path = f"{checkpoint_dir(df.sparkSession)}/clickforge/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
