"""Download totals of earlier clicks, shifts between days and the channel report."""

import random

import pytest
from pyspark.sql import functions as F
from clickforge.plans.history import label_history
from clickforge.plans.reports import channel_quality

T0 = 1_776_000_000


def _history(spark, rows):
    df = spark.createDataFrame([(i, k, T0 + t, label) for i, (k, t, label) in enumerate(rows)], "i long, k long, t long, label boolean")
    out = label_history(df.withColumn("at", F.timestamp_seconds("t")), ["k"], "label", "at", "hits")
    return {r.i: (r.hits_by_k, r.rate_by_k) for r in out.collect()}


def test_history_holds_earlier_seconds_only(spark):
    rows = [(1, 0, True), (1, 0, False), (1, 5, None), (1, 5, True), (1, 9, False), (2, 9, True), (None, 9, True)]
    assert _history(spark, rows) == {0: (0, None), 1: (0, None), 2: (1, 0.5), 3: (1, 0.5), 4: (2, 2 / 3), 5: (0, None), 6: (None, None)}


def test_no_row_sees_its_own_label_or_a_later_one(spark):
    rows = [(i % 2, i // 3, i % 5 == 0) for i in range(24)]
    before = _history(spark, rows)
    changed = 13
    after = _history(spark, [(k, t, label != (i == changed)) for i, (k, t, label) in enumerate(rows)])
    differing = {i for i in before if before[i] != after[i]}
    assert differing and all(rows[i][1] > rows[changed][1] for i in differing)


def test_history_reaches_back_over_hours_without_a_join(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 2, None]), draw.randrange(9000), draw.choice([True, False, None])) for _ in range(400)]
    found = _history(spark, rows)
    for i, (k, t, _) in enumerate(rows):
        past = [label for other, s, label in rows if other == k and s < t and label is not None]
        assert found[i] == ((None, None) if k is None else (sum(past), sum(past) / len(past) if past else None))
    df = spark.range(9).select("id", F.timestamp_seconds("id").alias("at"), (F.col("id") > 3).alias("label"))
    assert "Join" not in label_history(df, ["id"], "label", "at", "hits")._jdf.queryExecution().optimizedPlan().toString()


def test_expected_downloads_of_channels_with_their_own_apps(spark):
    clicks = spark.createDataFrame([(1, 1, 7, 1), (1, 1, 7, 0), (2, 1, 7, 0), (None, 2, 8, 1), (None, 2, 8, 1)],
                                   "ip long, app int, channel int, is_attributed int")
    rows = {r.channel: r for r in channel_quality(clicks).collect()}
    assert all(r.expected_downloads == pytest.approx(r.downloads) for r in rows.values())
    assert (rows[7].ips, rows[7].top_ip_share) == (2, pytest.approx(2 / 3)) and (rows[8].ips, rows[8].top_ip_share) == (0, 0)
