"""The subset-search example: dominance, progress, leaves and pruning."""

import datetime as dt
import random

from pyspark.sql import functions as F
from clickforge.plans import stacking

SCORES = [("a", 0.70), ("b", 0.80), ("c", 0.60), ("ab", 0.75), ("ac", 0.72), ("bc", 0.80)]


def _names(df):
    return sorted("".join(r.features) for r in df.collect())


def test_search_finds_features_that_help_only_together(spark, tmp_path, monkeypatch):
    # 40 features. Two of them, useless alone, tell the classes apart together; every other one spoils a set.
    features = [f"f{i:02}" for i in range(40)]

    def score(names):
        return 0.9 if set(names) == {"f07", "f31"} else 0.5 - 0.01 * (len(names) - 1)

    monkeypatch.setattr(stacking.models, "cross_validated", lambda sample, sets, model: [(score(s), 1) for s in sets])
    scores, named = stacking.run_search(spark, str(tmp_path), features, None)
    assert ("f07", "f31") in stacking.sets_found(scores, named)
    again, _ = stacking.run_search(spark, str(tmp_path), features, None)
    assert again.count() == scores.count() == scores.select("features").distinct().count()
