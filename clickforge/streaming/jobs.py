"""Streaming jobs over arriving click-log and ledger files.

Every job reads its input with ``readStream`` (Parquet files arriving in a
folder, with a declared schema so a changed file fails the query), keeps its
progress in a checkpoint below the shared working folder, and is run with
``availableNow``: it drains what has arrived and stops; a rerun resumes from
the checkpoint without loss or duplication.

Sinks are exactly-once: the Parquet file sink commits through its own log,
and ``foreachBatch`` writers replace the output of their batch id, so a
retried batch overwrites rather than duplicates.

Jobs whose per-row result depends on rows that may arrive later (trailing
counts, next-click deltas) keep the arrived rows as durable state and, per
micro-batch, recompute only the key groups the batch touched, replacing
their previous values; the current result is the latest value per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.operators.boosting import score_all
from clickforge.operators.delta import Neighbour, neighbour_deltas
from clickforge.operators.spectral import BIN_SECONDS, spread_from_histograms
from clickforge.operators.trailing import TrailingSpec, trailing_aggregates
from clickforge.plans import selection as S
from clickforge.plans.stacking import DEFAULT_WEIGHTS, blend
from clickforge.sources import store
from clickforge.sources.tables import DECLARED, SchemaError, check_declared

LATENESS = "6 hours"

TRAIN_STREAM_SCHEMA = ", ".join(f"{c} {t}" for c, t in DECLARED["train_clicks"].items())
TEST_STREAM_SCHEMA = ", ".join(f"{c} {t}" for c, t in DECLARED["test_clicks"].items())
SCORES_SCHEMA = ("search_id bigint, model string, step bigint, features array<string>, score double, "
                 "recorded_at timestamp")
STACK_SCHEMA = "click_id bigint, model string, score double, scored_at timestamp"


def arriving(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """Files of one table arriving in ``folder``: ``<table>*.parquet``, each a
    file or a folder of part files. A renamed, added or retyped column in any
    of them is an error."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    declared = {f.name: f.dataType.simpleString() for f in spark.createDataFrame([], schema).schema}
    found = spark.read.option("mergeSchema", True).parquet(path)
    check_declared(found, declared, table)
    if unknown := set(found.columns) - set(declared):
        raise SchemaError(f"{table}: undeclared columns {sorted(unknown)}")
    return spark.readStream.schema(schema).parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = store.stream_path(spark, data_dir, name)
    return f"{base}/output", f"{base}/checkpoint"


def _by_batch(path: str):
    """A foreachBatch writer replacing ``path/batch=<id>`` (idempotent)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _latest(spark: SparkSession, path: str, keys) -> DataFrame:
    """Latest version of each key over the per-batch outputs."""
    if not store.exists(spark, path):
        return None
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


# Ingest and running counts ---------------------------------------------------

def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled clicks written once each, via the file sink."""
    out, ckpt = _paths(spark, data_dir, "click_ingest")
    rows = arriving(spark, data_dir, "train_clicks", TRAIN_STREAM_SCHEMA).select(
        "ip", "app", "device", "os", "channel", "click_time", (F.col("is_attributed") == 1).alias("is_attributed"))
    _run(rows.writeStream.format("parquet").option("path", out), ckpt)
    return spark.read.parquet(out)


def stream_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks per ip in streaming state; each micro-batch writes the
    ips it changed, and the current table is the latest count per ip."""
    out, ckpt = _paths(spark, data_dir, "group_counts")
    counts = (arriving(spark, data_dir, "train_clicks", TRAIN_STREAM_SCHEMA).where(F.col("ip").isNotNull())
              .groupBy("ip").agg(F.count(F.lit(1)).alias("clicks")))
    _run(counts.writeStream.outputMode("update").foreachBatch(_by_batch(out)), ckpt)
    return _latest(spark, out, ["ip"]).select("ip", "clicks")


def _keyed_recompute(spark: SparkSession, data_dir: str, name: str, keys, compute) -> DataFrame:
    """Stream rows into a durable arrived-rows table; per batch, recompute
    ``compute`` for the key groups the batch touched and store their rows
    under the batch id. Each row carries a stable id from its arrival
    (batch id, position) so later versions replace earlier ones."""
    base = store.stream_path(spark, data_dir, name)
    arrived, out, ckpt = f"{base}/arrived", f"{base}/output", f"{base}/checkpoint"

    def step(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_rid", F.concat_ws(":", F.lit(batch_id), F.monotonically_increasing_id()))
        tagged.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")
        everything = spark.read.parquet(arrived).drop("batch")
        touched = spark.read.parquet(f"{arrived}/batch={batch_id}").select(*keys).dropna().distinct()
        scope = everything.join(touched, keys, "left_semi")
        compute(scope).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        nulls = spark.read.parquet(f"{arrived}/batch={batch_id}").where(
            " OR ".join(f"{k} IS NULL" for k in keys))
        compute(nulls).write.mode("append").parquet(f"{out}/batch={batch_id}")

    src = arriving(spark, data_dir, "train_clicks", TRAIN_STREAM_SCHEMA).select(
        "ip", "app", "device", "os", "channel", "click_time")
    _run(src.writeStream.foreachBatch(step), ckpt)
    return _latest(spark, out, ["_rid"]).drop("_rid")


def stream_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute trailing clicks per ip, final once all rows arrived;
    late rows (any delay) are placed at their own time."""
    def compute(rows: DataFrame) -> DataFrame:
        return trailing_aggregates(rows, ["ip"], "click_time", 300,
                                   [TrailingSpec("trailing_5min_count_by_ip", "count")],
                                   order_cols=["app", "device", "os", "channel", "_rid"])
    out = _keyed_recompute(spark, data_dir, "trailing_counts", ["ip"], compute)
    return out.select("ip", "app", "device", "os", "channel", "click_time", "trailing_5min_count_by_ip")


def stream_next_click_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted seconds to the next click of the same (ip, app, device, os):
    a row's value is replaced when a later batch brings its next click."""
    keys = ["ip", "app", "device", "os"]

    def compute(rows: DataFrame) -> DataFrame:
        return neighbour_deltas(rows, [Neighbour("next_click_by_ip_app_device_os", keys, -1)], "click_time", ["channel", "_rid"])
    out = _keyed_recompute(spark, data_dir, "next_click_delta", keys, compute)
    return out.select("ip", "app", "device", "os", "channel", "click_time", "next_click_by_ip_app_device_os")


def stream_spectral_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts per (ip, ten-minute bucket, 20 s bin) kept in streaming
    state with a six-hour watermark; each batch writes the bins it changed
    and the score is computed from the latest bin counts."""
    out, ckpt = _paths(spark, data_dir, "spectral_spread")
    rows = arriving(spark, data_dir, "train_clicks", TRAIN_STREAM_SCHEMA).where(F.col("ip").isNotNull())
    t = F.unix_seconds("click_time")
    bins = (rows.withWatermark("click_time", LATENESS)
            .groupBy("ip", F.window("click_time", "10 minutes").alias("w"),
                     F.floor((t % 600) / BIN_SECONDS).cast("int").alias("_bin"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .select("ip", F.unix_seconds(F.col("w.start")).alias("_start"), "_bin", "_c"))
    _run(bins.writeStream.outputMode("update").foreachBatch(_by_batch(out)), ckpt)
    latest = _latest(spark, out, ["ip", "_start", "_bin"])
    hist = (latest.groupBy("ip", "_start")
            .agg(F.sum("_c").alias("clicks"), F.min("_bin").alias("_first"), F.max("_bin").alias("_last"),
                 F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_bins")))
    scored = spread_from_histograms(hist)
    return scored.select("ip", F.timestamp_seconds("_start").alias("bucket_start"), "clicks", "spread")


# Ledgers and scores ---------------------------------------------------------------

def stream_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null score per (click, model) in streaming state; each
    batch upserts the blend of the clicks it touched (by batch id) and the
    table is the latest blend per click."""
    out, ckpt = _paths(spark, data_dir, "blend")
    scores = arriving(spark, data_dir, "stack_scores", STACK_SCHEMA)
    latest = (scores.groupBy("click_id", "model")
              .agg(F.max_by("score", F.when(F.col("score").isNotNull(), F.struct("scored_at", "score")))
                   .alias("score"), F.max("scored_at").alias("scored_at")))
    state = f"{out}/pairs"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        pairs = _latest(spark, state, ["click_id", "model"])
        touched = batch.select("click_id").distinct()
        blended = blend(pairs.join(touched, "click_id", "left_semi"), DEFAULT_WEIGHTS)
        blended.write.mode("overwrite").parquet(f"{out}/blend/batch={batch_id}")

    _run(latest.writeStream.outputMode("update").foreachBatch(step), ckpt)
    return _latest(spark, f"{out}/blend", ["click_id"]).select("click_id", "is_attributed", "models")


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger records appended as they arrive (a restart's duplicate records
    collapse in the ledger normalisation); each batch recomputes progress of
    the searches it touched."""
    base = store.stream_path(spark, data_dir, "search_progress")
    arrived, out, ckpt = f"{base}/arrived", f"{base}/output", f"{base}/checkpoint"
    features = spark.read.parquet(f"{data_dir.rstrip('/')}/search_features.parquet")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")
        touched = batch.select("search_id").distinct()
        scores = spark.read.parquet(arrived).drop("batch").join(touched, "search_id", "left_semi")
        feats = features.join(touched, "search_id", "left_semi")
        recs = S.with_status(S.ledger(scores, feats))
        S.progress_of(recs, S.universes(feats)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(arriving(spark, data_dir, "search_scores", SCORES_SCHEMA).writeStream.foreachBatch(step), ckpt)
    done = _latest(spark, out, ["search_id"])
    idle = features if done is None else features.join(done, "search_id", "left_anti")
    none = S.with_status(S.ledger(spark.createDataFrame([], SCORES_SCHEMA), idle))
    unscored = S.progress_of(none, S.universes(idle))
    return unscored if done is None else done.unionByName(unscored)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks to score, scored on arrival by a model fitted once on the
    labelled log; the file sink writes each click once across restarts."""
    from clickforge.functions.time import local_hour, scoring_block
    from clickforge.plans.stacking import click_model

    model = click_model(spark, data_dir)
    out, ckpt = _paths(spark, data_dir, "scoring")
    rows = (arriving(spark, data_dir, "test_clicks", TEST_STREAM_SCHEMA)
            .where(scoring_block("click_time").isNotNull())
            .withColumn("hour", local_hour("click_time")))
    scored = rows.select("click_id", score_all(rows, {"chance": model})["chance"].alias("is_attributed"))
    _run(scored.writeStream.format("parquet").option("path", out), ckpt)
    return spark.read.parquet(out)
