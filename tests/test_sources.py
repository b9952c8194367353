"""Archives, stored results, streams and definitions: nothing that arrived may be missed."""

import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickforge.operators.delta import neighbour_delta
from clickforge.operators.trailing import TrailingSpec, trailing_aggregates
from clickforge.plans import features, ingest
from clickforge.sources import store
from clickforge.streaming import jobs

HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed\n"
ROW = "7,1,1,2,3,2026-04-13 10:00:00,,0\n"


def _clicks(spark, first, n):
    return spark.range(first, first + n).select(
        F.col("id").alias("ip"), *[F.lit(1).alias(c) for c in ("app", "device", "os", "channel")],
        F.timestamp_seconds(F.col("id") + 1_776_000_000).alias("click_time"),
        F.lit(None).cast("timestamp").alias("attributed_time"), F.lit(0).cast("tinyint").alias("is_attributed"))


def test_stored_results_follow_the_input(spark, tmp_path):
    table = str(tmp_path / "train_clicks.parquet")
    _clicks(spark, 0, 5).write.parquet(table)
    before = store.work_path(spark, str(tmp_path), "x")
    assert before == store.work_path(spark, str(tmp_path), "x")
    stream = store.stream_path(spark, str(tmp_path), "x")
    _clicks(spark, 5, 5).write.mode("append").parquet(table)
    assert before != store.work_path(spark, str(tmp_path), "x")
    assert stream == store.stream_path(spark, str(tmp_path), "x")


def test_stream_reads_table_folders_once_and_refuses_renamed_columns(spark, tmp_path):
    folder, table = str(tmp_path), str(tmp_path / "train_clicks.parquet")
    _clicks(spark, 0, 20).repartition(3).write.parquet(table)
    assert jobs.stream_click_ingest(spark, folder).count() == 20
    _clicks(spark, 20, 5).write.mode("append").parquet(table)
    assert jobs.stream_click_ingest(spark, folder).count() == 25
    _clicks(spark, 25, 5).withColumnRenamed("channel", "chan").write.mode("append").parquet(table)
    with pytest.raises(ValueError, match="chan"):
        jobs.stream_click_ingest(spark, folder)


def test_changed_definition_is_not_taken_from_the_store(spark, tmp_path):
    _clicks(spark, 0, 2).write.parquet(str(tmp_path / "train_clicks.parquet"))
    frame = spark.createDataFrame([(0, 1), (1, 1)], "row_id long, n int")
    old = features.FeatureSpec("n", "window", ("ip",), aggregator="count")
    new = features.FeatureSpec("n", "window", ("app",), aggregator="count")
    features.write_feature(spark, str(tmp_path), frame, ["n"], specs=[old])
    assert "n" in features.stored_features(spark, str(tmp_path), [old])
    assert "n" not in features.stored_features(spark, str(tmp_path), [new])


def test_trailing_variance_of_large_values(spark):
    rows = spark.createDataFrame([(1, i, 10 ** 9 + i % 2) for i in range(6)], "ip long, t long, v long").withColumn(
        "click_time", F.timestamp_seconds("t"))
    out = trailing_aggregates(rows, ["ip"], "click_time", 60, [TrailingSpec("v2", "var", "v")], order_cols=["t"])
    assert out.orderBy("t").collect()[-1].v2 == pytest.approx(0.3)
    assert out.orderBy("t").first().v2 is None


def test_delta_plan_grows_by_the_same_amount(spark, tmp_path):
    _clicks(spark, 0, 5).write.parquet(str(tmp_path / "clicks"))
    source = frame = spark.read.parquet(str(tmp_path / "clicks"))
    for n in range(1, 5):
        frame = neighbour_delta(frame, ["ip"], "click_time", -n, f"n{n}", source=source)
    scans = frame._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert scans == 5


def test_narrowed_clicks_are_read_back_and_compared(spark, small_dir, monkeypatch):
    assert ingest.narrow_types(spark, small_dir).count() == 6
    write = ingest.store.write_table
    monkeypatch.setattr(ingest.store, "write_table", lambda df, path: write(df.withColumn("app", F.lit(1).cast("smallint")), path))
    with pytest.raises(ValueError, match="differ"):
        ingest.narrow_types(spark, small_dir)
