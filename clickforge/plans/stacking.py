"""Model jobs: fit, score, explain, cross-validate, select features, stack
and blend, and write submissions."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.time import local_hour
from clickforge.operators import ranking
from clickforge.operators.boosting import PRESETS, Booster, Fit, fit_all, score_all, score_by_fold
from clickforge.operators.metrics import roc_auc
from clickforge.plans import ingest, models
from clickforge.plans import selection as S
from clickforge.plans.frames import MODEL_FEATURES, all_rows, build_features, scoring_frame, training_frame
from clickforge.plans.sampling import training_sample, training_sample_frame
from clickforge.sources import store
from clickforge.sources.tables import read_clicks, read_table

DEFAULT_WEIGHTS = {"lgbm": 1.0, "xgb": 1.0, "catboost": 2.0}
CLICK_FEATURES = ("app", "device", "os", "channel", "hour")


def holdout_frame(frame: DataFrame, frac: float = 0.1, flag: str = "is_valid") -> DataFrame:
    return ranking.stratified_split(frame, "row_id", "target", frac, ranking.DEFAULT_SEED, flag)


def exact_auc(rows: DataFrame, model: Booster) -> dict:
    """Rows, positives and exact AUC of a model on labelled rows."""
    scored = rows.select(score_all(rows, {"s": model})["s"].alias("score"), F.col("target").alias("y")).persist()
    found = roc_auc(scored, "score", "y").first().asDict()
    scored.unpersist()
    return found


def fitted_model(spark: SparkSession, data_dir: str) -> tuple[Booster, dict]:
    """The fast preset on the training frame with a stratified 10% holdout; fitted once and saved."""
    def build():
        frame = store.written(holdout_frame(training_frame(spark, data_dir)), "fit-rows")
        model = fit_all(frame, [Fit("lgbm", MODEL_FEATURES, PRESETS["lgbm"])])[0]
        return model, exact_auc(frame.where("is_valid"), model)
    return models.saved(spark, data_dir, "lgbm", build)


def click_model(spark: SparkSession, data_dir: str) -> Booster:
    """The fast preset on the labelled log itself: codes and local hour only, so that a click can be scored as it arrives."""
    def build():
        clicks = (read_clicks(spark, data_dir, "train_clicks", ("ip", "app", "device", "os", "channel", "click_time", "is_attributed"))
                  .withColumn("hour", local_hour("click_time")).withColumn("target", F.col("is_attributed") == 1))
        clicks = clicks.withColumn("row_id", F.xxhash64("ip", "click_time", *CLICK_FEATURES))
        clicks = store.written(holdout_frame(clicks.select("row_id", "target", *CLICK_FEATURES)), "fit-clicks")
        return fit_all(clicks, [Fit("clicks", CLICK_FEATURES, PRESETS["lgbm"])])[0], {}
    return models.saved(spark, data_dir, "lgbm-clicks", build)[0]


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fast preset and report the kept rounds and the exact
    holdout AUC of the kept model."""
    model, found = fitted_model(spark, data_dir)
    return spark.createDataFrame(
        [("lgbm", model.rounds, found["rows"], found["positives"], found["auc"])],
        "preset string, rounds int, holdout_rows bigint, holdout_positives bigint, holdout_auc double")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download probability of every click to score, from the saved model."""
    rows = scoring_frame(spark, data_dir)
    chance = score_all(rows, {"chance": fitted_model(spark, data_dir)[0]})["chance"]
    return rows.select(F.col("sub").alias("click_id"), chance.alias("is_attributed"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.importance(spark, fitted_model(spark, data_dir)[0])


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold, fifty-round cross-validated AUC of {app, channel}."""
    features = ["app", "channel"]
    auc, best = models.cross_validated(training_sample(spark, data_dir), [features])[0]
    return spark.createDataFrame([(features, auc, best)], "features array<string>, cv_auc double, best_round int")


# Feature-subset search --------------------------------------------------------

LEDGER = "search_id long, model string, step long, features array<string>, score double"


#: Sets scored in one job; what a stopped search loses at most.
SETS_AT_ONCE = 200


def run_search(spark: SparkSession, data_dir: str, features: Sequence[str], sample: DataFrame, name: str = "lgbm-1", search_id: int = 1,
               model: str = "lgbm", threshold: float = S.STOP_THRESHOLD, number: int = S.STOP_NUMBER) -> tuple[DataFrame, DataFrame]:
    """Score candidate sets until the stop condition holds or none remain; returns the ledger and the features' bits.

    Candidates of the smallest size are fitted together, ``SETS_AT_ONCE`` in one
    job, and recorded in the order of their masks up to the one with which the
    search may stop. A stopped search goes on from its ledger. Progress is
    complete exactly when no candidate remains, so sets that were never scored
    need not be counted, and the number of features is not limited by them.
    """
    path = store.work_path(spark, data_dir, "search", name)
    named = spark.createDataFrame([(search_id, model, f, i, 0) for i, f in enumerate(features)],
                                  "search_id long, model string, feature string, bit int, added_step long")
    schema, universe = f"{LEDGER}, recorded_at timestamp", S.universes(named)
    bits = {f: 1 << i for i, f in enumerate(features)}
    high, last, above = S.HighLeaves(sum(bits.values()), threshold), 0, 0
    while True:
        scores = spark.read.schema(schema).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], schema)
        for r in scores.where(F.col("step") > last).orderBy("step").collect():
            last, above = r["step"], high.add(sum(bits[f] for f in r["features"]), r["score"])
        if above >= number:
            return scores, named
        found = S.candidates_of(S.with_status(S.ledger(scores, named)), universe).orderBy("size", "mask").limit(SETS_AT_ONCE).collect()
        if not found:
            return scores, named
        found = [c for c in found if c["size"] == found[0]["size"]]
        values = models.cross_validated(sample, [c["features"] for c in found], model)
        new = []
        for c, (auc, _) in zip(found, values, strict=True):
            last, score = last + 1, None if auc != auc else auc
            new.append((search_id, model, last, list(c["features"]), score))
            above = high.add(c["mask"], score)
            if above >= number:
                break
        spark.createDataFrame(new, LEDGER).withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished search over the six model features, with each recorded set's status."""
    scores, named = run_search(spark, data_dir, MODEL_FEATURES, training_sample(spark, data_dir))
    return S.with_status(S.ledger(scores, named)).select("model", "mask", "features", "score", "step", "status")


def search_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score so far after each step of the feature search."""
    return S.learning_curve(run_search(spark, data_dir, MODEL_FEATURES, training_sample(spark, data_dir))[0])


def sets_found(scores: DataFrame, named: DataFrame) -> list[tuple[str, ...]]:
    """The feature sets that a search ends with: its surviving leaves."""
    leaves = S.leaves(S.with_status(S.ledger(scores, named)), S.universes(named)).orderBy("size", "mask").collect()
    return [tuple(sorted(r["features"])) for r in leaves]


# Stacking ---------------------------------------------------------------------

def _column_name(model: str, features: Sequence[str]) -> str:
    return f"{model}_" + "_".join(sorted(features))


def first_layer(rows: DataFrame, sets: Sequence[Sequence[str]], model: str = "lgbm", k: int = 3, held_out: str | None = None) -> DataFrame:
    """A prediction of every row for each feature set.

    Labelled rows are predicted by a model fitted on the other folds, all other
    rows by one fitted on every labelled row. With ``k`` = 0 the latter predicts
    all rows. Rows flagged by the column ``held_out`` reach no fit.
    """
    usable = rows.where(F.col("target").isNotNull() & (~F.col(held_out) if held_out else F.lit(True)))
    labelled = holdout_frame(usable.select("row_id", "target"))
    if k:
        labelled = ranking.stratified_folds(labelled, "row_id", "target", k)
    rows = store.written(rows.join(labelled.drop("target"), "row_id", "left"), "stack-rows")
    fits = [Fit(_column_name(model, s), tuple(s), PRESETS[model], fold) for s in sets for fold in [*range(k), None]]
    found = fit_all(rows.where(F.col("is_valid").isNotNull()), fits)
    by_fold: dict[str, dict[int | None, Booster]] = {}
    for fit, made in zip(fits, found, strict=True):
        by_fold.setdefault(fit.name, {})[fit.without_fold] = made
    columns = {name: score_by_fold(rows, own) for name, own in by_fold.items()} if k else score_all(rows, {n: own[None] for n, own in by_fold.items()})
    kept = ["row_id", "sub", "target", *([held_out] if held_out else [])]
    return rows.select(*kept, *(c.alias(n) for n, c in columns.items()))


OOF_SETS = (("app", "channel"), ("app", "channel", "device", "hour", "ip_count", "os"))


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = store.work_path(spark, data_dir, "stack", "level_one_oof")
    return store.read_or_build(spark, path, lambda: first_layer(all_rows(spark, data_dir), OOF_SETS))


def level_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per leaf of the feature search, each predicting every
    timeline row (fitted on all labelled rows, as the first stacking layer)."""
    found = sets_found(*run_search(spark, data_dir, MODEL_FEATURES, training_sample(spark, data_dir)))
    return first_layer(all_rows(spark, data_dir), found, k=0)


def second_layer(rows: DataFrame, inputs: Sequence[str]) -> dict[str, Booster]:
    """Three presets fitted on the first layer's predictions of labelled rows (10% stratified holdout)."""
    names = list(DEFAULT_WEIGHTS)
    labelled = store.written(holdout_frame(rows.where(F.col("target").isNotNull())), "second-layer-rows")
    return dict(zip(names, fit_all(labelled, [Fit(n, tuple(inputs), PRESETS[n]) for n in names]), strict=True))


def level_two_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        first = out_of_fold_predictions(spark, data_dir)
        rows = first.where(F.col("sub").isNotNull())
        scores = score_all(rows, second_layer(first, [_column_name("lgbm", s) for s in OOF_SETS]))
        return rows.select(F.col("sub").alias("click_id"), *(c.alias(n) for n, c in scores.items()))
    return store.read_or_build(spark, store.work_path(spark, data_dir, "stack", "level_two"), build)


# Blending and submissions -------------------------------------------------------

def blend(scores: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Weighted mean, per click, of each model's latest non-null score
    (latest ``scored_at``, then highest score). One row per click id with
    ``is_attributed`` (null when no model has a score) and ``models``. A
    single aggregation pass per level; no join."""
    latest = (scores.groupBy("click_id", "model")
              .agg(F.max_by("score", F.when(F.col("score").isNotNull(),
                                            F.struct("scored_at", "score"))).alias("score")))
    if weights:
        w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
        weight = F.element_at(w, F.col("model"))
    else:
        weight = F.lit(1.0)
    used = latest.withColumn("_w", F.when(F.col("score").isNotNull(), weight))
    return used.groupBy("click_id").agg(
        (F.sum(F.col("_w") * F.col("score")) / F.sum("_w")).alias("is_attributed"),
        F.count("_w").cast("int").alias("models"))


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return blend(read_table(spark, data_dir, "stack_scores"), DEFAULT_WEIGHTS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Comma-separated text with a header row, replacing any earlier
    output at ``path``; one file only when asked."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema("click_id bigint, is_attributed double").csv(path)


def write_submission(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Every test click with its blended probability (empty when none),
    written as CSV and read back."""
    blended = blend(read_table(spark, data_dir, "stack_scores"), DEFAULT_WEIGHTS)
    clicks = read_clicks(spark, data_dir, "test_clicks", ("click_id",))
    sub = clicks.join(blended.select("click_id", "is_attributed"), "click_id", "left")
    path = store.work_path(spark, data_dir, "submission")
    write_csv(sub, path, single_file)
    return read_submission(spark, path)


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logs and spec to a written submission, reporting the blend's
    AUC on validation rows that no fit has seen. The search takes every built
    feature."""
    ingest.ingest_click_logs(spark, data_dir)
    ingest.validate_click_logs(spark, data_dir)
    names = [c for c in build_features(spark, data_dir).columns if c != "row_id"]
    rows = all_rows(spark, data_dir, names)
    split = holdout_frame(rows.where(F.col("target").isNotNull()).select("row_id", "target"), flag="held_out").drop("target")
    rows = store.written(rows.join(split, "row_id", "left").fillna(False, "held_out"), "stack-input")
    sample = store.written(training_sample_frame(rows.where("target IS NOT NULL AND NOT held_out")), "search-sample")
    sets = sets_found(*run_search(spark, data_dir, names, sample, "built-features"))
    first = store.written(first_layer(rows, sets, held_out="held_out"), "first-layer")
    boosters = second_layer(first.where(~F.col("held_out")), [_column_name("lgbm", s) for s in sets])
    scores = score_all(first, boosters)
    blended = sum(F.lit(w) * scores[n] for n, w in DEFAULT_WEIGHTS.items()) / sum(DEFAULT_WEIGHTS.values())
    report = roc_auc(first.where("held_out").select(blended.alias("score"), F.col("target").alias("y")), "score", "y")
    store.write_table(report, store.work_path(spark, data_dir, "submission_report"))
    path = store.work_path(spark, data_dir, "submission_end_to_end")
    write_csv(first.where(F.col("sub").isNotNull()).select(F.col("sub").alias("click_id"), blended.alias("is_attributed")), path)
    return read_submission(spark, path)
