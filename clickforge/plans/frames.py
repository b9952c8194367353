"""Feature-store jobs and the model-ready frames built from it."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.keys import all_present
from clickforge.operators.group import attach_counts
from clickforge.plans import features as fs
from clickforge.plans.timeline import timeline

IP_COUNT = fs.FeatureSpec("ip_count", "window", ("ip",), None, "count")
NEXT_BY_DEVICE = fs.FeatureSpec("ip_app_device_os_next", "delta", ("ip", "app", "device", "os"), offset=-1)
MODEL_FEATURES = ("app", "device", "os", "channel", "hour", "ip_count")


def ensure(spark: SparkSession, data_dir: str, specs) -> None:
    """Compute and store the given features unless already stored."""
    fs.build(spark, data_dir, list(specs))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every feature of the spec that is not stored yet, then return
    the full feature table (row id and one column per spec row)."""
    specs = fs.load_spec(spark, data_dir)
    fs.build(spark, data_dir, specs)
    names = [s.name for s in specs]
    return fs.assemble(spark, data_dir, names).select("row_id", *names)


def feature_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ip_count (clicks per ip over the whole timeline) and return it
    as read back from the store. A rerun replaces the stored table."""
    rows = timeline(spark, data_dir).select("row_id", "ip")
    frame = attach_counts(rows, {"ip_count": ["ip"]})
    path = fs.write_feature(spark, data_dir, frame, ["ip_count"], table="ip_count")
    return fs.read_stored(spark, path).select("row_id", "ip_count")


def feature_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training label of every labelled timeline row, by its alias."""
    return fs.read_feature(spark, data_dir, "target").select("row_id", "target")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ip_count and next-click delta joined onto every timeline row."""
    ensure(spark, data_dir, [IP_COUNT, NEXT_BY_DEVICE])
    spine = timeline(spark, data_dir).select("row_id", "app", "channel")
    return fs.assemble(spark, data_dir, ["ip_count", "ip_app_device_os_next"], spine=spine)


def _hour_share(rows: DataFrame, specs) -> DataFrame:
    """Share of the key group's clicks that fall in the row's local day and
    hour: a burstiness feature."""
    out = rows
    for s in specs:
        keys = list(s.grouped)
        out = attach_counts(out, {"_all": keys, "_hour": [*keys, "day", "hour"]})
        out = out.withColumn(s.name, F.when(all_present(keys), F.col("_hour") / F.col("_all"))).drop("_all", "_hour")
    return out


HOUR_SHARE = fs.FeatureSpec("ip_hour_share", "hour_share", ("ip",))


def custom_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user generator plugged in by name: the spec row calls
    ``hour_share`` and the result is stored like any built-in feature."""
    fs.register_generator("hour_share", _hour_share)
    fs.build(spark, data_dir, [HOUR_SHARE])
    return fs.assemble(spark, data_dir, ["ip_hour_share"]).select("row_id", "ip_hour_share")


def _with_features(spark: SparkSession, data_dir: str, rows: DataFrame, kept: list, features: Sequence[str]) -> DataFrame:
    if "ip_count" in features:
        ensure(spark, data_dir, [IP_COUNT])
    own = [c for c in features if c in rows.columns]
    return fs.assemble(spark, data_dir, list(features), spine=rows.select("row_id", *kept, *own))


def training_frame(spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Every labelled row with its label and the given stored or base
    features, computed on the full timeline; no sampling."""
    rows = timeline(spark, data_dir).where(F.col("is_attributed").isNotNull())
    return _with_features(spark, data_dir, rows, [F.col("is_attributed").alias("target")], features).select("row_id", "target", *features)


CHOSEN_FEATURES = ("app", "ip_app_count", "ip_nunique_app", "ip_app_var_hour", "ip_5min_count", "ip_app_device_os_next", "ip_spread_10")


def spec_training_frame(spark: SparkSession, data_dir: str, features: Sequence[str] = CHOSEN_FEATURES) -> DataFrame:
    """Every labelled row with its label and any features that the timeline or the spec
    names, in their declared types. Those not stored yet are computed and stored first;
    a name that neither has is an error."""
    ensure(spark, data_dir, [s for s in fs.load_spec(spark, data_dir) if s.name in features])
    return training_frame(spark, data_dir, features)


def scoring_frame(spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Every row to score with its submission id and the given features."""
    rows = timeline(spark, data_dir).where(F.col("click_id").isNotNull())
    return _with_features(spark, data_dir, rows, [F.col("click_id").alias("sub")], features).select("row_id", "sub", *features)


def all_rows(spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Every timeline row with its id to score, its label (either may be null) and the given features."""
    kept = [F.col("click_id").alias("sub"), F.col("is_attributed").alias("target")]
    return _with_features(spark, data_dir, timeline(spark, data_dir), kept, features).select("row_id", "sub", "target", *features)
