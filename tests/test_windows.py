"""Golden cases for group, trailing and neighbour features, including ties
in time, frame edges and the shifted delta encoding; and all of them against a
plain version on random rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from clickforge.functions import keys as key_functions
from clickforge.operators.delta import Neighbour, neighbour_delta, neighbour_deltas
from clickforge.operators.group import GroupSpec, attach_counts, attach_group_stats
from clickforge.operators.trailing import TrailingSpec, TrailingWindow, trailing_aggregates, trailing_windows
from clickforge.plans.click_features import next_click_features, trailing_window_features

BASE = 1_776_000_000
ROWS = [(0, 1, 0, 10), (1, 1, 0, 20), (2, 2, 5, 5), (3, 1, 59, 30), (4, 1, 60, None),
        (5, 1, 60, 40), (6, 2, 65, 7), (7, 3, 70, 1)]
EXPECTED = {  # row_id: (group count, trailing count, trailing sum, next, previous)
    0: (5, 1, 10, 10, 0), 1: (5, 2, 30, 69, 10), 2: (2, 1, 5, 70, 0), 3: (5, 3, 60, 11, -49),
    4: (5, 2, 30, 10, 9), 5: (5, 3, 70, 0, 10), 6: (2, 1, 7, 0, -50), 7: (1, 1, 1, 0, 0)}


@pytest.fixture()
def clicks(spark):
    df = spark.createDataFrame([(r, ip, BASE + t, v) for r, ip, t, v in ROWS],
                               "row_id long, ip long, t long, v long")
    return df.withColumn("click_time", F.timestamp_seconds("t"))


def test_window_golden(clicks):
    df = attach_group_stats(clicks, ["ip"], [GroupSpec("n", "count")])
    df = trailing_aggregates(df, ["ip"], "click_time", 60,
                             [TrailingSpec("tc", "count"), TrailingSpec("ts", "sum", "v")],
                             order_cols=["row_id"])
    df = neighbour_delta(df, ["ip"], "click_time", -1, "nxt", order_cols=["row_id"])
    df = neighbour_delta(df, ["ip"], "click_time", 1, "prv", order_cols=["row_id"])
    got = {r.row_id: (r.n, r.tc, r.ts, r.nxt, r.prv) for r in df.collect()}
    assert got == EXPECTED


def test_null_keys_give_null(spark):
    df = spark.createDataFrame([(1, BASE), (None, BASE + 1), (None, BASE + 2)], "ip long, t long")
    df = df.withColumn("click_time", F.timestamp_seconds("t"))
    out = attach_group_stats(df, ["ip"], [GroupSpec("n", "count")])
    out = trailing_aggregates(out, ["ip"], "click_time", 300, [TrailingSpec("tc", "count")])
    out = neighbour_delta(out, ["ip"], "click_time", -1, "nxt")
    rows = {r.t: (r.n, r.tc, r.nxt) for r in out.collect()}
    assert rows[BASE] == (1, 1, 0)
    assert rows[BASE + 1] == (None, None, None) and rows[BASE + 2] == (None, None, None)


def test_second_next_across_seconds(spark):
    times = [0, 5, 9, 30, 31, 100]
    df = spark.createDataFrame([(1, BASE + t, i) for i, t in enumerate(times)], "ip long, t long, i long")
    df = df.withColumn("click_time", F.timestamp_seconds("t"))
    out = neighbour_delta(df, ["ip"], "click_time", -2, "n2", order_cols=["i"])
    got = [r.n2 for r in out.orderBy("i").collect()]
    assert got == [times[i + 2] - times[i] + 10 if i + 2 < len(times) else 0 for i in range(len(times))]


def test_trailing_extremes_and_median(spark):
    # Same-second rows after the current one are outside its frame.
    data = [(0, 0, 5), (1, 0, 9), (2, 30, 1), (3, 61, 4), (4, 61, 8)]
    df = spark.createDataFrame([(1, BASE + t, i, v) for i, t, v in data], "ip long, t long, i long, v long")
    df = df.withColumn("click_time", F.timestamp_seconds("t"))
    out = trailing_aggregates(df, ["ip"], "click_time", 60,
                              [TrailingSpec("mx", "max", "v"), TrailingSpec("md", "median", "v"),
                               TrailingSpec("mean", "mean", "v"), TrailingSpec("var", "var", "v")],
                              order_cols=["i"])
    got = {r.i: (r.mx, r.md, r.mean) for r in out.collect()}
    assert got[0] == (5, 5.0, 5.0)
    assert got[1] == (9, 7.0, 7.0)
    assert got[2] == (9, 5.0, 5.0)
    assert got[3] == (4, 2.5, 2.5)   # frame (1, 61]: rows 2 and 3
    assert got[4] == (8, 4.0, 13 / 3)


def _plain(rows, width, offset):
    """Each row's frame values and neighbour time, by looping over all rows of its key."""
    out = {}
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, (_, t, row, _) in enumerate(group):
            frame = [v for _, s, _, v in group[: i + 1] if t - width < s]
            known = [v for v in frame if v is not None]
            other = i - offset
            delta = group[other][1] - t + 10 if 0 <= other < len(group) else 0
            out[row] = (None,) * 9 if key is None else (
                len(frame), len(known), sum(known) if known else None, min(known, default=None), max(known, default=None),
                statistics.fmean(known) if known else None, statistics.variance(known) if len(known) > 1 else None,
                statistics.median(known) if known else None, delta)
    return out


@pytest.mark.parametrize("width,offset", [(1, -1), (2, 2), (7, -3), (30, 1), (500, -2)])
def test_random_rows_match_a_plain_version(spark, width, offset):
    draw = random.Random(width)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), BASE + draw.randrange(120), i, draw.choice([None, *range(10**6, 10**6 + 9)])) for i in range(400)]
    df = spark.createDataFrame(rows, "ip long, t long, row_id long, v long").withColumn("click_time", F.timestamp_seconds("t"))
    specs = [TrailingSpec("rows", "count"), *[TrailingSpec(a, a, "v") for a in ("count", "sum", "min", "max", "mean", "var", "median")]]
    out = trailing_aggregates(df, ["ip"], "click_time", width, specs, order_cols=["row_id"])
    out = neighbour_delta(out, ["ip"], "click_time", offset, "delta", order_cols=["row_id"], source=df)
    want = _plain(rows, width, offset)
    for r in out.collect():
        for found, value in zip(r[5:], want[r.row_id], strict=True):
            assert found == value or found == pytest.approx(value, rel=1e-9, abs=1e-9), (r, want[r.row_id])


def test_one_busy_hour_of_one_key_runs_in_many_tasks(spark):
    df = spark.range(30000).select(F.lit(1).alias("ip"), "id", F.timestamp_seconds(BASE + F.col("id") % 3600).alias("click_time"))
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        for out in (trailing_aggregates(df, ["ip"], "click_time", 60, [TrailingSpec("x", "count")], order_cols=["id"]),
                    neighbour_delta(df, ["ip"], "click_time", -1, "x", order_cols=["id"])):
            tasks = out.groupBy(F.spark_partition_id().alias("task")).agg(F.count("x").alias("rows")).collect()
            assert len(tasks) == 8 and max(t.rows for t in tasks) < 30000 / 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,reads", [(next_click_features, 6), (trailing_window_features, 1)])
def test_each_key_set_reads_the_log_once(spark, small_dir, job, reads):
    # Trailing windows need the rows alone; deltas read them, and those of busy keys with four key sets.
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == reads


@pytest.mark.parametrize("busy", [1.0, 0.3, 0.01])
def test_shared_windows_and_deltas_match_a_plain_version(spark, monkeypatch, busy):
    monkeypatch.setattr(key_functions, "BUSY_SHARE", busy)
    draw = random.Random(7)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([1, 2]), BASE + draw.randrange(200), i, draw.choice([None, *range(9)])) for i in range(500)]
    df = spark.createDataFrame(rows, "ip long, app long, t long, row_id long, v long").withColumn("click_time", F.timestamp_seconds("t"))
    kinds = ("count", "sum", "min", "max", "mean", "var", "median")
    windows = [TrailingWindow(keys, width, [TrailingSpec(f"{width}rows", "count"), *[TrailingSpec(f"{width}{a}", a, "v") for a in kinds]])
               for keys, width in ((["ip", "app"], 7), (["ip"], 45))]
    out = trailing_windows(df, windows, "click_time", ["row_id"])
    out = neighbour_deltas(out, [Neighbour("second", ["ip", "app"], -2), Neighbour("last", ["ip"], 1)], "click_time", ["row_id"])
    pairs = [(ip and (ip, app), t, i, v) for ip, app, t, i, v in rows]
    narrow, wide = _plain(pairs, 7, -2), _plain([(ip, t, i, v) for ip, _, t, i, v in rows], 45, 1)
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        want = (*narrow[r.row_id][:-1], *wide[r.row_id][:-1], narrow[r.row_id][-1], wide[r.row_id][-1])
        for value, right in zip(r[6:], want, strict=True):
            assert value == right or value == pytest.approx(right, rel=1e-9, abs=1e-9), (r, want)


def test_a_frame_median_is_kept_in_order(spark):
    # All frames together hold 50 million values.
    df = spark.range(10000).select(F.lit(1).alias("ip"), "id", (F.col("id") % 100).alias("v"), F.timestamp_seconds(BASE + F.floor(F.col("id") / 20)).alias("click_time"))
    out = trailing_aggregates(df, ["ip"], "click_time", 600, [TrailingSpec("m", "median", "v")], ["id"])
    assert "collect_list" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.where("id = 9999").first().m == 49.5


def test_rows_of_a_hot_group_spread_over_tasks(spark):
    # One key holds four fifths of the rows, and nothing is small enough to broadcast unasked.
    df = spark.range(20000).withColumn("ip", F.when(F.col("id") % 5 > 0, F.lit(-1)).otherwise(F.col("id")))
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        out = attach_group_stats(df, ["ip"], [GroupSpec("n", "count"), GroupSpec("top", "max", "id")])
        tasks = out.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"), F.sum("n")).collect()
        assert out.where("n <> if(ip = -1, 16000, 1) or top <> if(ip = -1, 19999, id)").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(t.rows for t in tasks) == 20000
    assert max(t.rows for t in tasks) < 2 * 20000 / len(tasks) and len(tasks) > 4


def test_many_rows_are_dealt_in_parts_that_fit_in_memory(spark, monkeypatch):
    monkeypatch.setattr(key_functions, "ROWS_PER_TASK", 1000)
    df = spark.range(30000).select((F.col("id") % 5000).alias("ip"), "id", F.timestamp_seconds(BASE + F.col("id")).alias("click_time"))
    for out in (trailing_aggregates(df, ["ip"], "click_time", 60, [TrailingSpec("x", "max", "id")], order_cols=["id"]),
                neighbour_deltas(df, [Neighbour("x", ["ip"], -1)], "click_time", ["id"])):
        tasks = out.groupBy(F.spark_partition_id().alias("task")).agg(F.count("x").alias("rows")).collect()
        assert sum(t.rows for t in tasks) == 30000 and max(t.rows for t in tasks) < 2500


@pytest.mark.parametrize("busy", [1.0, 0.3, 0.01])
def test_counts_of_several_key_sets_share_a_shuffle(spark, monkeypatch, busy):
    monkeypatch.setattr(key_functions, "BUSY_SHARE", busy)
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([1, 2, None]), i) for i in range(300)]
    out = attach_counts(spark.createDataFrame(rows, "ip long, app long, i long"), {"n": ["ip"], "m": ["ip", "app"]})
    want = [(ip, app, i, ip and sum(r[0] == ip for r in rows), ip and app and sum(r[:2] == (ip, app) for r in rows)) for ip, app, i in rows]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[2]) == want
    if busy == 1.0:
        plain = out.where("ip IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
        assert plain.count("RepartitionByExpression") == 1
