"""Spectral spread golden cases: counts per 20-second bin, real transform
and literal modes, and the exact truncation at an integer boundary."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clickforge.operators.spectral import binned_counts, spectral_spread, spread_from_histograms

BUCKET = 1_776_000_000  # a multiple of 600
CASES = {  # bin counts: (real transform, literal)
    (1,): (0, 0), (1, 1, 1): (0, 0), (1, 0, 1): (4714, 1571), (3, 0, 1): (1319, 439),
    (2, 0, 2, 0, 2): (2915, 244), (4, 1, 0, 0, 0, 1): (299, 97), (2, 1): (5000, 0)}


def _rows(cases):
    out = []
    for key, counts in enumerate(cases):
        for b, n in enumerate(counts):
            out += [(key, BUCKET + 20 * b + 3)] * n
    return out


def _frame(spark, cases):
    df = spark.createDataFrame(_rows(cases), "ip long, t long")
    return df.withColumn("click_time", F.timestamp_seconds("t"))


def test_golden_spreads(spark):
    cases = list(CASES)
    df = _frame(spark, cases)
    for mode, idx in (("dft", 0), ("literal", 1)):
        got = {r.ip: r.spread for r in spectral_spread(df, ["ip"], "click_time", 10, mode).collect()}
        assert got == {i: CASES[c][idx] for i, c in enumerate(cases)}, mode


def test_binned_counts_fill_inner_gaps(spark):
    df = _frame(spark, [(0, 2, 0, 0, 1)])
    got = [(r.bin, r.clicks) for r in binned_counts(df, ["ip"], "click_time", 10).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]


def _numpy_spread(counts):
    c = np.array(counts, float)
    a = c - c.mean()
    if a.max() > 0:
        a = a / a.max()
    p = np.abs(np.fft.fft(a) / len(c)) ** 2
    return 10000 * p.std()


def test_groups_are_scored_in_batches_and_busy_ones_exactly(spark):
    """Functions applied to one element at a time made up nearly all of the job's time."""
    hist = spark.createDataFrame([(1, {7: 3_000_000, 8: 1_000_000}), (2, {0: 2_000_001, 29: 5}), (3, {4: 9})], "ip long, _bins map<int, long>")
    scored = spread_from_histograms(hist)
    assert "lambda" not in scored._jdf.queryExecution().executedPlan().toString()
    got = {r.ip: r.spread for r in scored.collect()}
    assert got == {1: 5000, 2: int(_numpy_spread([2_000_001, *[0] * 28, 5])), 3: 0}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=30).filter(lambda c: c[0] > 0 and c[-1] > 0),
                min_size=1, max_size=6))
def test_matches_numpy_transform(spark, cases):
    df = _frame(spark, cases)
    got = {r.ip: r.spread for r in spectral_spread(df, ["ip"], "click_time", 10).collect()}
    for i, counts in enumerate(cases):
        want = _numpy_spread(counts)
        # Away from an integer boundary the floating value decides the result.
        if abs(want - round(want)) > 1e-6:
            assert got[i] == int(want), counts
        else:
            assert abs(got[i] - want) <= 1, counts
