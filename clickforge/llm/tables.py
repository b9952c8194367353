"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import checkpoint_dir, ensure_adaptive

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    ensure_adaptive(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later jobs then start from the written rows, whichever executors are lost
    meanwhile, and the shuffle files that led to them are removed at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm/{uuid.uuid4().hex}"
    with _shuffle_files_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_in(rows: DataFrame, wanted: DataFrame, column: str, bits: int = 24) -> DataFrame:
    """The rows whose ``column`` is among those of ``wanted``, and few others, without a shuffle.

    A bitmap of hashes, 2 MB at most, is sent to all tasks. A join that follows
    then moves little more than the rows it keeps.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(1 << bits)) + 1
    pages = (wanted.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.withColumn("_page", F.bitmap_bucket_number(slot)).join(F.broadcast(pages), "_page").where(is_set).select(rows.columns)
