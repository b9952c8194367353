"""Features come back from the store as they were declared, and equal plain calculations."""

import pytest
from pyspark.sql import functions as F

from clickforge.plans import features, frames
from clickforge.plans.timeline import timeline


def test_stored_integers_are_narrow_and_come_back_as_declared(spark, tmp_path):
    frame = spark.createDataFrame([(0, 1, 300, 2**40, 0.5), (1, None, -5, None, None)], "row_id long, a long, b int, c long, d double")
    path = features.write_feature(spark, str(tmp_path), frame, ["a", "b", "c", "d"])
    assert [t for _, t in spark.read.parquet(path).dtypes] == ["bigint", "tinyint", "smallint", "bigint", "double"]
    back = features.read_stored(spark, path)
    assert back.dtypes == frame.dtypes and sorted(back.collect()) == sorted(frame.collect())


def test_training_data_on_chosen_features(spark, small_dir):
    found = frames.spec_training_frame(spark, small_dir)
    assert [t for _, t in found.dtypes] == ["bigint", "boolean", "int", "bigint", "bigint", "double", "bigint", "bigint", "int"]
    rows = timeline(spark, small_dir).toPandas()
    known = rows.dropna(subset=["ip"])
    groups = known.groupby(["ip", "app"])["hour"]
    rows["ip_app_count"], rows["ip_app_var_hour"] = groups.transform("size"), groups.transform("var")
    rows["ip_nunique_app"] = known.groupby("ip")["app"].transform("nunique")
    want = rows[rows["is_attributed"].notna()].set_index("row_id")
    got = found.toPandas().set_index("row_id")
    assert len(got) == len(want) and (got["target"] == want["is_attributed"].astype(bool)).all()
    for name in ("app", "ip_app_count", "ip_nunique_app", "ip_app_var_hour"):
        off = (got[name].astype(float) - want[name].astype(float)).abs()
        assert off.max() < 1e-9 and (got[name].isna() == want[name].isna()).all(), name


def test_unknown_features_fail(spark, small_dir):
    with pytest.raises(KeyError, match="no_such_feature"):
        frames.spec_training_frame(spark, small_dir, ["app", "no_such_feature"])


def test_share_of_an_hour_is_counted_over_the_day(spark, small_dir):
    shares = frames.custom_feature(spark, small_dir)
    rows = timeline(spark, small_dir).toPandas().dropna(subset=["ip"])
    want = rows.groupby(["ip", "day", "hour"])["row_id"].transform("size") / rows.groupby("ip")["row_id"].transform("size")
    got = shares.where(F.col("ip_hour_share").isNotNull()).toPandas().set_index("row_id")["ip_hour_share"]
    assert len(got) == len(rows) and (got.loc[rows["row_id"]].to_numpy() == pytest.approx(want.to_numpy()))


def test_group_features_of_one_build_match_a_plain_version(spark):
    rows = [(1, 1, 0), (1, 2, 1), (1, 2, 2), (2, 1, 3), (None, 1, 4), (2, None, 5)]
    specs = [features.FeatureSpec("n", "window", ("ip",), None, "count"), features.FeatureSpec("both", "window", ("ip", "app"), None, "count"),
             features.FeatureSpec("apps", "window", ("ip",), "app", "nunique"), features.FeatureSpec("by_app", "window", ("app",), None, "count")]
    out = features.group_features(spark.createDataFrame(rows, "ip long, app long, row_id long"), specs)
    found = {r.row_id: (r.n, r.both, r.apps, r.by_app) for r in out.collect()}
    assert found == {0: (3, 1, 2, 3), 1: (3, 2, 2, 2), 2: (3, 2, 2, 2), 3: (2, 1, 1, 3), 4: (None, None, None, 3), 5: (2, None, 1, None)}
