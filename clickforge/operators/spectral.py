"""Binned click counts and the spectral regularity score.

For each key group and tumbling bucket of ``dt`` minutes (aligned to
multiples of ``60 * dt`` epoch seconds), clicks are counted in 20-second bins
from the group's first to its last occupied bin, giving ``c[0..N-1]``. With
``a = c - mean(c)`` divided by ``max(a)`` when that is positive, the score is
``trunc(10000 * stddev_pop(P))`` where ``P[k] = |DFT(a)[k] / N|^2``.

No transform is evaluated. By Parseval's theorem, applied twice,

    stddev_pop(P) = sqrt(sum_{l=1..N-1} (N * C[l] - S^2)^2) / (N * M^2)

where ``C[l] = sum_j c[j] * c[(j + l) mod N]`` is the circular
autocorrelation of the integer counts, ``S = sum(c)`` and
``M = N * max(c) - S`` (the score is 0 when ``M = 0``). Everything under the
root is an integer, so the truncation is made exact by an integer check of
the floating-point candidate.

``mode='literal'`` reproduces the variant that skips the transform and takes
``stddev_pop(a^2) / N^2`` instead.

Work per group is bounded by the bins of one bucket (``3 * dt``), never by the
number of clicks: the counting itself is a map-side partial aggregation. Groups with
equally many bins are scored together, a batch at a time.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.functions.keys import all_present, as_list
from clickforge.functions.time import epoch_seconds

BIN_SECONDS = 20
SCALE = 10000


def _bucketed(df: DataFrame, keys: list[str], time_col: str, dt_minutes: int) -> DataFrame:
    width = 60 * int(dt_minutes)
    t = epoch_seconds(time_col)
    bucket = F.floor(t / F.lit(width))
    return (df.where(all_present(keys))
            .withColumn("_bucket", bucket)
            .withColumn("_bin", F.floor((t - bucket * width) / F.lit(BIN_SECONDS)).cast("int")))


def bucket_histograms(df: DataFrame, keys: Sequence[str], time_col: str,
                      dt_minutes: int = 10) -> DataFrame:
    """One row per (keys, bucket) with rows: ``_bucket`` (bucket index),
    ``clicks``, ``_first``/``_last`` occupied bins and ``_bins`` (a map from
    occupied bin to its count, at most ``3 * dt`` entries)."""
    keys = as_list(keys)
    counts = (_bucketed(df, keys, time_col, dt_minutes)
              .groupBy(*keys, "_bucket", "_bin").agg(F.count(F.lit(1)).alias("_c")))
    return (counts.groupBy(*keys, "_bucket")
            .agg(F.sum("_c").alias("clicks"), F.min("_bin").alias("_first"),
                 F.max("_bin").alias("_last"),
                 F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_bins")))


def _spreads(counts: np.ndarray, mode: str) -> np.ndarray:
    """The score of each line of counts, all with the same number of bins.

    Both modes take the root of a sum of squared integers over an integer. A value this
    near a whole number is settled with integers of any size, all others by rounding down.
    """
    n, clicks = counts.shape[1], counts.sum(1)
    above = n * counts.max(1) - clicks
    if mode == "dft":
        twice = np.hstack([counts, counts])
        found = [n * np.einsum("ij,ij->i", counts, twice[:, lag:lag + n]) - clicks ** 2 for lag in range(1, n)]
        apart, power, factor = np.stack(found, axis=1), 1, 1
    else:
        squares = (n * counts - clicks[:, None]) ** 2
        apart, power, factor = n * squares - squares.sum(1)[:, None], 3, n
    score = SCALE * np.sqrt((apart.astype(float) ** 2).sum(1) / factor) / (float(n) ** power * above.astype(float) ** 2)
    whole = np.rint(score)
    near = np.flatnonzero(np.abs(score - whole) < 1e-6)
    if len(near):
        total, wanted = (apart[near].astype(object) ** 2).sum(1), whole[near].astype(np.int64).astype(object)
        reached = (wanted * n ** power * above[near].astype(object) ** 2) ** 2 * factor <= SCALE ** 2 * total
        score[near] = whole[near] - ~reached.astype(bool)
    return np.floor(score)


def _spreads_of_maps(bins: pa.MapArray, mode: str) -> np.ndarray:
    """The score of each map from occupied bin to count."""
    out, starts = np.zeros(len(bins), np.int32), bins.offsets.to_numpy()
    if not len(bins):
        return out
    place, count = (x.to_numpy()[starts[0]:starts[-1]].astype(np.int64) for x in (bins.keys, bins.items))
    starts = starts - starts[0]
    group = np.repeat(np.arange(len(bins)), np.diff(starts))
    place = place - np.minimum.reduceat(place, starts[:-1])[group]
    width = np.maximum.reduceat(place, starts[:-1]) + 1
    line = np.empty(len(bins), np.int64)
    for n in np.unique(width[width > 1]):
        groups, own = np.flatnonzero(width == n), width[group] == n
        line[groups] = np.arange(len(groups))
        counts = np.zeros((len(groups), n), np.int64)
        counts[line[group[own]], place[own]] = count[own]
        uneven = (counts != counts[:, :1]).any(1)
        out[groups[uneven]] = _spreads(counts[uneven], mode)
    return out


def spread_from_histograms(h: DataFrame, mode: str = "dft") -> DataFrame:
    """Adds ``spread`` (int) to the output of :func:`bucket_histograms`."""
    if mode not in ("dft", "literal"):
        raise ValueError(f"unknown mode {mode!r}")

    @F.arrow_udf("int")
    def spread(bins: pa.Array) -> pa.Array:
        return pa.array(_spreads_of_maps(bins, mode), pa.int32())

    return h.withColumn("spread", spread("_bins"))


def spectral_spread(df: DataFrame, keys: Sequence[str], time_col: str,
                    dt_minutes: int = 10, mode: str = "dft") -> DataFrame:
    """One row per (keys, bucket) with rows: keys, ``bucket_start``
    (timestamp), ``clicks`` and ``spread``."""
    keys = as_list(keys)
    width = 60 * int(dt_minutes)
    h = spread_from_histograms(bucket_histograms(df, keys, time_col, dt_minutes), mode)
    return h.select(*keys, F.timestamp_seconds(F.col("_bucket") * width).alias("bucket_start"),
                    "clicks", "spread", "_bucket")


def binned_counts(df: DataFrame, keys: Sequence[str], time_col: str,
                  dt_minutes: int = 10) -> DataFrame:
    """One row per (keys, bucket, bin) from the first to the last occupied bin
    of each group, with ``clicks`` (0 for empty inner bins); bins are
    renumbered so the first occupied bin is 0."""
    keys = as_list(keys)
    width = 60 * int(dt_minutes)
    h = bucket_histograms(df, keys, time_col, dt_minutes)
    exploded = h.select(*keys, "_bucket", "_first", "_bins",
                        F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_first"))).alias("bin"))
    return exploded.select(
        *keys, F.timestamp_seconds(F.col("_bucket") * width).alias("bucket_start"),
        F.col("bin").cast("int").alias("bin"),
        F.coalesce(F.element_at("_bins", F.col("_first") + F.col("bin")), F.lit(0)).cast("bigint")
        .alias("clicks"))


def attach_spread(df: DataFrame, keys: Sequence[str], time_col: str, dt_minutes: int,
                  name: str, mode: str = "dft") -> DataFrame:
    """Every row of ``df`` with the spread of its (keys, bucket) group, joined
    back on the keys and bucket index; null for a null key."""
    keys = as_list(keys)
    width = 60 * int(dt_minutes)
    scores = spectral_spread(df, keys, time_col, dt_minutes, mode).select(
        *keys, "_bucket", F.col("spread").alias(name))
    rows = df.withColumn("_bucket", F.floor(epoch_seconds(time_col) / F.lit(width)))
    return rows.join(scores, on=[*keys, "_bucket"], how="left").drop("_bucket")
