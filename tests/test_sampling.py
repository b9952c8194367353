"""Exact sample sizes, reproducibility, AUC and blend examples."""

import pytest
from pyspark.sql import functions as F

from clickforge.operators import ranking
from clickforge.plans.stacking import blend


def _labels(spark, pos, neg):
    rows = [(i, i < pos) for i in range(pos + neg)]
    return spark.createDataFrame(rows, "row_id long, y boolean").repartition(3)


@pytest.mark.parametrize("prop,kept", [(0.2, 40), (0.3, 24), (0.5, 10), (1.5, 40)])
def test_downsample_counts(spark, prop, kept):
    out = ranking.downsample(_labels(spark, 10, 990), "row_id", "y", prop)
    assert out.where("y").count() == 10
    assert out.where("not y").count() == kept


def test_downsample_keeps_all_when_few_negatives(spark):
    assert ranking.downsample(_labels(spark, 10, 20), "row_id", "y", 0.2).count() == 30


def test_downsample_is_reproducible_across_partitioning(spark):
    a = ranking.downsample(_labels(spark, 10, 990), "row_id", "y").select("row_id")
    b = ranking.downsample(_labels(spark, 10, 990).repartition(7), "row_id", "y").select("row_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_folds_and_split_sizes(spark):
    df = _labels(spark, 10, 25)
    folds = ranking.stratified_folds(df, "row_id", "y", 3)
    sizes = {(r.y, r.fold): r["count"] for r in folds.groupBy("y", "fold").count().collect()}
    assert sizes == {(True, 0): 4, (True, 1): 3, (True, 2): 3, (False, 0): 9, (False, 1): 8, (False, 2): 8}
    split = ranking.stratified_split(df, "row_id", "y", 0.1)
    valid = {r.y: r["count"] for r in split.where("is_valid").groupBy("y").count().collect()}
    assert valid == {True: 1, False: 3}   # round(1.0) and round(2.5) halves up


def test_first_rows_are_those_of_the_full_ranking_and_few_rows_move(spark):
    df = spark.range(0, 3000, 1, 3).select((F.col("id") % 2900).alias("row_id"), (F.col("id") % 7 == 0).alias("y")).withColumn("_home", F.spark_partition_id())
    split = ranking.stratified_split(df, "row_id", "y", 0.3)
    assert split.where(F.spark_partition_id() == F.col("_home")).count() >= 2990
    ranked = ranking.hash_rank(df, "row_id", groups=["y"])
    wanted = ranked.where(F.col("_rank") <= F.floor(F.col("_group_rows") * 0.3 + 0.5))
    assert sorted(r[0] for r in split.where("is_valid").select("row_id").collect()) == sorted(r[0] for r in wanted.select("row_id").collect())


def test_blend_example_and_latest_score(spark):
    rows = [(1, "lgbm", 0.2, 10), (1, "xgb", 0.5, 10), (1, "catboost", 0.8, 10),
            (1, "lgbm", 0.9, 5),      # older score: ignored
            (1, "xgb", None, 20),     # null score: ignored
            (2, "lgbm", None, 1)]     # no usable score
    df = spark.createDataFrame(rows, "click_id long, model string, score double, t long").withColumn(
        "scored_at", F.timestamp_seconds("t"))
    got = {r.click_id: (r.is_attributed, r.models) for r in
           blend(df, {"lgbm": 1, "xgb": 1, "catboost": 2}).collect()}
    assert got[1][0] == pytest.approx(0.575) and got[1][1] == 3
    assert got[2] == (None, 0)
