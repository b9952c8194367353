"""The click timeline: train, test and supplement logs merged into one
numbered table.

Rows are every train click, every test click inside the scoring blocks
(local hours 12-14, 17-19 and 21-23), and every supplement click outside the
observed ``[first, last]`` span of each (local date, block) of kept test
clicks, as unlabelled context for features. Nothing is deduplicated.
``row_id`` numbers the rows 0..N-1 in the order
``(click_time, ip, app, device, os, channel, click_id)`` with nulls first; it
is assigned once, persisted, and every later job joins on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.time import (epoch_seconds, local_date, local_day, local_hour,
                                       scoring_block)
from clickforge.operators.ranking import exact_rank
from clickforge.sources import store
from clickforge.sources.tables import read_clicks

TIMELINE_COLUMNS = ("row_id", "ip", "app", "device", "os", "channel", "click_time", "day", "hour",
                    "is_attributed", "click_id")
# Timeline order; the label last only separates rows that tie on everything else.
ORDER = ("click_time", "ip", "app", "device", "os", "channel", "click_id", "is_attributed")


def block_bounds_of(test: DataFrame) -> DataFrame:
    """First and last click time and row count of each (local date, block)
    of test clicks; clicks outside the blocks are ignored. At most three rows
    per local date of the test log."""
    return (test.withColumn("block", scoring_block("click_time")).where(F.col("block").isNotNull())
            .groupBy(local_date("click_time").alias("local_date"), "block")
            .agg(F.min("click_time").alias("first_click"), F.max("click_time").alias("last_click"),
                 F.count(F.lit(1)).alias("clicks")))


def gap_rows(supplement: DataFrame, bounds: DataFrame) -> DataFrame:
    """Supplement clicks inside no block span (bounds inclusive).

    A block's span lies inside its local date, so the range anti-join is an
    equi-join on the local date plus a range condition. The bounds table has
    at most three rows per local date, so it is broadcast."""
    spans = F.broadcast(bounds.select(F.col("local_date").alias("_d"), "first_click", "last_click"))
    rows = supplement.withColumn("_d", local_date("click_time"))
    cond = ((rows["_d"] == spans["_d"]) & (rows["click_time"] >= spans["first_click"])
            & (rows["click_time"] <= spans["last_click"]))
    return rows.join(spans, cond, "left_anti").drop("_d")


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline rows before numbering."""
    cols = ["ip", "app", "device", "os", "channel", "click_time"]
    train = read_clicks(spark, data_dir, "train_clicks", tuple(cols) + ("is_attributed",))
    test = read_clicks(spark, data_dir, "test_clicks", ("click_id", *cols))
    supp = read_clicks(spark, data_dir, "supplement_clicks", ("click_id", *cols))
    kept_test = test.where(scoring_block("click_time").isNotNull())
    context = gap_rows(supp, block_bounds_of(test))
    labelled = train.select(*cols, (F.col("is_attributed") == 1).alias("is_attributed"),
                            F.lit(None).cast("bigint").alias("click_id"))
    scored = kept_test.select(*cols, F.lit(None).cast("boolean").alias("is_attributed"), "click_id")
    ctx = context.select(*cols, F.lit(None).cast("boolean").alias("is_attributed"),
                         F.lit(None).cast("bigint").alias("click_id"))
    return labelled.unionByName(scored).unionByName(ctx)


def number_rows(rows: DataFrame) -> DataFrame:
    """Dense row ids from 0 in timeline order, via per-second bucket offsets
    (no single-task global sort)."""
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    ranked = exact_rank(rows, order, epoch_seconds("click_time"), rank_col="_rank")
    return ranked.withColumn("row_id", F.col("_rank") - 1).drop("_rank", "_group_rows")


def build_timeline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = number_rows(merged_rows(spark, data_dir))
    rows = rows.withColumn("day", local_day("click_time")).withColumn("hour", local_hour("click_time"))
    return rows.select(*TIMELINE_COLUMNS)


def timeline_path(spark: SparkSession, data_dir: str) -> str:
    return store.work_path(spark, data_dir, "timeline")


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted timeline, built and written on first use together with
    the label table ``target (row_id, is_attributed)`` and the id table
    ``sub (row_id, click_id)``."""
    path = timeline_path(spark, data_dir)
    if not store.committed(spark, path):
        store.write_table(build_timeline_rows(spark, data_dir), path)
        tl = spark.read.parquet(path)
        store.write_table(tl.where(F.col("is_attributed").isNotNull()).select("row_id", "is_attributed"),
                          store.work_path(spark, data_dir, "features", "target"))
        store.write_table(tl.where(F.col("click_id").isNotNull()).select("row_id", "click_id"),
                          store.work_path(spark, data_dir, "features", "sub"))
    return spark.read.parquet(path)


# Jobs ---------------------------------------------------------------------

def build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three logs into the numbered, persisted timeline."""
    return timeline(spark, data_dir).select(*TIMELINE_COLUMNS)


def block_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    test = read_clicks(spark, data_dir, "test_clicks", ("click_time",))
    return block_bounds_of(test).select("local_date", "block", "first_click", "last_click", "clicks")


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("click_id", "ip", "app", "device", "os", "channel", "click_time")
    test = read_clicks(spark, data_dir, "test_clicks", ("click_time",))
    supp = read_clicks(spark, data_dir, "supplement_clicks", cols)
    return gap_rows(supp, block_bounds_of(test)).select(*cols)
