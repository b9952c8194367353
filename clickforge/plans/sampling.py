"""Sampling jobs over the labelled timeline rows, and AUC reports.

All samplers are exact in their counts and reproducible: rows are chosen by
a seeded hash rank of the row id (see ``operators.ranking``), so the same
seed gives the same rows on every run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators import ranking
from clickforge.operators.group import GroupSpec, attach_group_stats
from clickforge.operators.metrics import auc_from_counts, binned_roc_auc, roc_auc
from clickforge.plans.frames import training_frame
from clickforge.plans.timeline import timeline
from clickforge.sources.tables import read_clicks

SEED = ranking.DEFAULT_SEED


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline(spark, data_dir).where(F.col("is_attributed").isNotNull()).select(
        "row_id", "is_attributed")


def class_balance(spark: SparkSession, data_dir: str, prop: float = 0.2) -> DataFrame:
    """Positives, negatives and how many negatives to drop for a target
    positive share."""
    df = read_clicks(spark, data_dir, "train_clicks", ("is_attributed",))
    counts = df.agg(F.count_if(F.col("is_attributed") == 1).alias("positives"),
                    F.count_if(F.col("is_attributed") == 0).alias("negatives"))
    drop = ranking.negatives_to_drop(F.col("positives"), F.col("negatives"), prop)
    return counts.select("positives", "negatives", F.lit(ranking.normalised_prop(prop)).alias("prop"),
                         drop.alias("negatives_to_drop"),
                         (F.col("negatives") - drop).alias("negatives_kept"))


def downsample(spark: SparkSession, data_dir: str, prop: float = 0.2, seed: int = SEED) -> DataFrame:
    """All positives and the exact number of negatives that make positives
    a ``prop`` share."""
    return ranking.downsample(_labelled(spark, data_dir), "row_id", "is_attributed", prop, seed).select(
        "row_id", "is_attributed")


def approx_downsample(spark: SparkSession, data_dir: str, prop: float = 0.2, seed: int = SEED) -> DataFrame:
    """All positives and each negative independently with the keep rate of
    the exact sampler: no ranking, one count per class."""
    return ranking.bernoulli_downsample(_labelled(spark, data_dir), "row_id", "is_attributed", prop,
                                        seed).select("row_id", "is_attributed")


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """As many negatives as positives, with ids, labels and base codes."""
    rows = timeline(spark, data_dir).where(F.col("is_attributed").isNotNull())
    kept = ranking.balanced_sample(rows.select("row_id", "is_attributed", "app", "device", "os", "channel"),
                                   "row_id", "is_attributed", seed)
    return kept.select("row_id", F.col("is_attributed").alias("target"), "app", "device", "os", "channel")


def stratified_split(spark: SparkSession, data_dir: str, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    """Exactly round(frac * n) validation rows in each class."""
    return ranking.stratified_split(_labelled(spark, data_dir), "row_id", "is_attributed", frac, seed).select(
        "row_id", "is_attributed", "is_valid")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Folds 0..k-1 of nearly equal size within each class."""
    return ranking.stratified_folds(_labelled(spark, data_dir), "row_id", "is_attributed", k, seed).select(
        "row_id", "is_attributed", "fold")


def training_sample_frame(frame: DataFrame, prop: float = 0.2, seed: int = SEED, k: int = 3) -> DataFrame:
    """Downsampled rows of a training frame with a stratified fold."""
    kept = ranking.downsample(frame, "row_id", "target", prop, seed)
    return ranking.stratified_folds(kept, "row_id", "target", k, seed)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted sample every candidate fit of a search reads."""
    from clickforge.sources import store
    path = store.work_path(spark, data_dir, "training_sample")
    out = store.read_or_build(spark, path, lambda: training_sample_frame(training_frame(spark, data_dir)))
    return out.select("row_id", "target", "app", "device", "os", "channel", "hour", "ip_count", "fold")


def _app_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_clicks(spark, data_dir, "train_clicks", ("app", "channel", "is_attributed"))
    df = df.where(F.col("channel").isNotNull()).withColumn("label", F.col("is_attributed") == 1)
    return attach_group_stats(df, ["app", "channel"], [GroupSpec("score", "count")])


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the app-channel click volume against the label."""
    return roc_auc(_app_channel_volume(spark, data_dir), "score", "label")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the same score from at most 1000 quantile bins."""
    return binned_roc_auc(_app_channel_volume(spark, data_dir), "score", "label", bins=1000)


SCREEN_CANDIDATES = ("app", "device", "os", "channel", "count_by_ip", "count_by_ip_app")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-feature AUC of each candidate. Candidates are unpivoted into
    (feature, score) rows and reduced to one row per distinct score before
    the ranking, so all candidates share one pass."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "app", "device", "os", "channel", "is_attributed"))
    df = attach_group_stats(df, ["ip"], [GroupSpec("count_by_ip", "count")])
    df = attach_group_stats(df, ["ip", "app"], [GroupSpec("count_by_ip_app", "count")])
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in SCREEN_CANDIDATES)
    long = df.selectExpr("is_attributed = 1 AS label",
                         f"stack({len(SCREEN_CANDIDATES)}, {pairs}) AS (feature, score)")
    counts = (long.where(F.col("score").isNotNull())
              .groupBy("feature", F.col("score").alias("_s"))
              .agg(F.count_if("label").alias("_p"), F.count_if(~F.col("label")).alias("_n")))
    return auc_from_counts(counts, groups=["feature"]).select("feature", "rows", "positives", "auc")
