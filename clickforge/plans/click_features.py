"""Per-click features computed directly on the labelled click log.

Each job takes ``(spark, data_dir)``, reads ``train_clicks`` from
``data_dir`` and returns one row per input row (repeats kept) with the base
columns copied and the feature columns appended, or a per-group table for
the bucketed scores. The time ``t`` of a click is its epoch second; ties in
time are broken by the code columns with nulls first, and exact repeats are
interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions.time import local_hour, local_day, local_time
from clickforge.operators.delta import Neighbour, neighbour_deltas
from clickforge.operators.group import GroupSpec, attach_counts, attach_group_stats
from clickforge.operators.spectral import binned_counts, spectral_spread
from clickforge.operators.trailing import TrailingSpec, TrailingWindow, trailing_aggregates, trailing_windows
from clickforge.sources.tables import BASE_COLUMNS, read_clicks, train_clicks

BASE = list(BASE_COLUMNS)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_clicks(spark, data_dir)


def _with_row_identity(df: DataFrame) -> DataFrame:
    """A final tiebreak so that several windows order exact repeats the same
    way: every feature of a row then refers to one position in one total
    order. The id comes from the scan (partition and position), costs no
    shuffle, and is the same when a lost partition is recomputed."""
    return df.withColumn("_id", F.monotonically_increasing_id())


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ip over the whole log, on every click."""
    df = _base(spark, data_dir)
    out = attach_group_stats(df, ["ip"], [GroupSpec("count_by_ip", "count")])
    return out.select(*BASE, "count_by_ip")


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of the local hour over each (ip, app)."""
    df = _base(spark, data_dir).withColumn("hour", local_hour("click_time"))
    out = attach_group_stats(df, ["ip", "app"], [GroupSpec("mean_hour_by_ip_app", "mean", "hour"),
                                                 GroupSpec("var_hour_by_ip_app", "var", "hour")])
    return out.select(*BASE, "mean_hour_by_ip_app", "var_hour_by_ip_app")


def group_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct apps and channels used by each ip."""
    df = _base(spark, data_dir)
    out = attach_group_stats(df, ["ip"], [GroupSpec("nunique_app_by_ip", "nunique", "app"),
                                          GroupSpec("nunique_channel_by_ip", "nunique", "channel")])
    return out.select(*BASE, "nunique_app_by_ip", "nunique_channel_by_ip")


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the ip in the trailing five minutes up to the click."""
    df = _base(spark, data_dir)
    out = trailing_aggregates(df, ["ip"], "click_time", 300,
                              [TrailingSpec("trailing_5min_count_by_ip", "count")],
                              order_cols=["app", "device", "os", "channel"])
    return out.select(*BASE, "trailing_5min_count_by_ip")


def trailing_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum and mean channel of the (ip, os) group over fifteen minutes."""
    df = _base(spark, data_dir)
    out = trailing_aggregates(df, ["ip", "os"], "click_time", 900,
                              [TrailingSpec("max_channel", "max", "channel"),
                               TrailingSpec("mean_channel", "mean", "channel")],
                              order_cols=["app", "device", "channel"])
    return out.select("ip", "os", "app", "device", "channel", "click_time",
                      F.col("max_channel").cast("int"), "mean_channel")


def trailing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median channel of the ip over the trailing ten minutes."""
    df = _base(spark, data_dir)
    out = trailing_aggregates(df, ["ip"], "click_time", 600,
                              [TrailingSpec("median_channel", "median", "channel")],
                              order_cols=["app", "device", "os", "channel"])
    return out.select(*BASE, "median_channel")


def next_event_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted seconds to the next click of the same (ip, app, device, os)."""
    df = _base(spark, data_dir)
    out = neighbour_deltas(df, [Neighbour("next_click_by_ip_app_device_os", ["ip", "app", "device", "os"], -1)], "click_time", ["channel"])
    return out.select(*BASE, "next_click_by_ip_app_device_os")


def previous_event_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted, signed seconds since the previous click of the same (ip, app)."""
    df = _base(spark, data_dir)
    out = neighbour_deltas(df, [Neighbour("previous_click_by_ip_app", ["ip", "app"], 1)], "click_time", ["device", "os", "channel"])
    return out.select(*BASE, "previous_click_by_ip_app")


def binned_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ip and ten-minute bucket, clicks in each 20-second bin."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "click_time"))
    return binned_counts(df, ["ip"], "click_time", 10)


def spectral_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodicity score per ip and ten-minute bucket (real transform)."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "click_time"))
    return spectral_spread(df, ["ip"], "click_time", 10, "dft").drop("_bucket")


def spectral_spread_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodicity score without the transform, for parity with stored
    features computed that way."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "click_time"))
    return spectral_spread(df, ["ip"], "click_time", 10, "literal").drop("_bucket")


def periodic_clickers(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most periodic (ip, bucket) groups, a fraud-review list.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of ``top`` rows per partition, so no task sees every group."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "click_time"))
    scores = spectral_spread(df, ["ip"], "click_time", 10, "dft").drop("_bucket")
    order = [F.col("spread").desc(), F.col("clicks").desc(), F.col("ip").asc(),
             F.col("bucket_start").asc()]
    best = scores.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ip", "bucket_start", "clicks", "spread")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time, day of month and hour of every click."""
    df = _base(spark, data_dir)
    return df.select(*BASE, local_time("click_time").alias("local_time"),
                     local_day("click_time").alias("day"), local_hour("click_time").alias("hour"))


def click_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard group click counts. Those by ip share one shuffle of the
    clicks; each step is skew-safe (see ``operators.group``)."""
    df = (_base(spark, data_dir).withColumn("day", local_day("click_time"))
          .withColumn("hour", local_hour("click_time")))
    by_ip = {"count_by_ip": ["ip"], "count_by_ip_app": ["ip", "app"], "count_by_ip_app_os": ["ip", "app", "os"],
             "count_by_ip_day_hour": ["ip", "day", "hour"]}
    out = attach_group_stats(attach_counts(df, by_ip), ["app", "channel"], [GroupSpec("count_by_app_channel", "count")], source=df)
    return out.select(*BASE, *by_ip, "count_by_app_channel")


def next_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard time-to-neighbour features."""
    df = _with_row_identity(_base(spark, data_dir))
    wanted = [Neighbour("next_by_ip_app_device_os", ["ip", "app", "device", "os"], -1),
              Neighbour("next2_by_ip_os_device", ["ip", "os", "device"], -2),
              Neighbour("previous_by_ip_app", ["ip", "app"], 1),
              Neighbour("previous_by_ip_channel", ["ip", "channel"], 1)]
    df = neighbour_deltas(df, wanted, "click_time", ["app", "device", "os", "channel", "_id"])
    return df.select(*BASE, *[w.name for w in wanted])


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard trailing-window features over 1, 5, 15 and 60 minutes."""
    df = _with_row_identity(_base(spark, data_dir))
    specs = [(["ip"], 5, TrailingSpec("ip_5min_os_count", "count", "os")),
             (["ip", "app"], 60, TrailingSpec("ip_app_60min_count", "count")),
             (["ip", "device"], 1, TrailingSpec("ip_device_1min_count", "count")),
             (["ip", "os"], 15, TrailingSpec("ip_os_15min_max_channel", "max", "channel"))]
    df = trailing_windows(df, [TrailingWindow(keys, 60 * minutes, [spec]) for keys, minutes, spec in specs], "click_time",
                          ["app", "device", "os", "channel", "_id"])
    return df.select(*BASE, "ip_5min_os_count", "ip_app_60min_count", "ip_device_1min_count",
                     F.col("ip_os_15min_max_channel").cast("int"))


def approx_distinct_apps_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct apps per ip. Counting (ip, app) pairs first makes this as
    cheap as a sketch here (the pairs are few and pre-aggregated map-side)
    and exact, which the small-count guarantee needs."""
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", "app")).where(F.col("ip").isNotNull())
    pairs = df.groupBy("ip", "app").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("ip").agg(F.sum("_n").alias("clicks"),
                                   F.count("app").alias("approx_apps"))


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median local hour per app from a mergeable quantile
    sketch (rank error at most 1/10000 of the group)."""
    df = read_clicks(spark, data_dir, "train_clicks", ("app", "click_time"))
    return (df.withColumn("hour", local_hour("click_time")).groupBy("app")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.percentile_approx("hour", 0.5, 10000).cast("int").alias("median_hour")))
