"""Scoring jobs with saved models, and their evaluation on a fixed holdout.

Saved models live in ``model_terms`` (intercept plus one centred and scaled
term per feature) and ``model_baselines`` (the medians and thresholds the
features need). The default model is the smallest ``model_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import FEATURES
from faultline.operators import evaluation as E
from faultline.operators.cleaning import clean_readings
from faultline.operators.features import FEATURE_INPUTS, baselines_from_table, failure_features, fill_rolling, model_rows
from faultline.operators.sampling import holdout_split
from faultline.operators.scoring import LinearModel, default_model_id, models_from_terms, score_many, score_with
from faultline.plans.sql import (
    FILLED,
    HASH_ORDER,
    TERMS_WIDE,
    clean_cte,
    features_ctes,
    fitted_stats_ctes,
    saved_stats_ctes,
    score_sql,
)
from faultline.sources.models import SavedModel, load_model, save_model, write_predictions
from faultline.sources.storage import new_work_dir
from faultline.sources.tables import read_table

SCORED_COLUMNS = (
    "asset_id", "ts", "reading_id", "preset_1", "preset_2", "total", "mean4", "n_high", "peak",
    "std3", "dev_group", "dev_global", "score", "prediction",
)


def _terms(spark, base_dir):
    return read_table(spark, base_dir, "model_terms")


def _history_features(spark, base_dir) -> DataFrame:
    clean = clean_readings(read_table(spark, base_dir, "sensor_readings"), columns=FEATURE_INPUTS).drop("loaded_at")
    rows, _ = failure_features(clean)
    return rows.select("asset_id", "ts", "reading_id", "label", *FEATURES).checkpoint(eager=True)


def saved_model(spark: SparkSession, base_dir: str, model_id: int | None = None) -> SavedModel:
    terms = _terms(spark, base_dir)
    mid = default_model_id(terms) if model_id is None else model_id
    model = models_from_terms(terms, [mid])[0]
    baselines = baselines_from_table(read_table(spark, base_dir, "model_baselines"), mid)
    return SavedModel(model, baselines)


def score_live(spark: SparkSession, live: DataFrame, saved: SavedModel) -> DataFrame:
    """Clean live readings, build features with the saved statistics (windows
    per asset within these rows), fill rolling gaps with -1 and score."""
    rows, _ = failure_features(clean_readings(live), baselines=saved.baselines, with_label=False)
    return score_with(fill_rolling(rows), saved.model)


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or new_work_dir(spark, name)
    write_predictions(df, path)
    return spark.read.parquet(path)


def score_failures(spark: SparkSession, base_dir: str, model_id: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Score live readings with a saved model and its saved statistics; writes
    every kept reading with its input and derived columns as Parquet and
    returns the written rows."""
    saved = saved_model(spark, base_dir, model_id)
    scored = score_live(spark, read_table(spark, base_dir, "live_readings"), saved)
    return _written(spark, scored, "score-failures", out_dir).select(*SCORED_COLUMNS)


def score_history_recomputed(spark: SparkSession, base_dir: str, model_id: int | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Score historical readings with a saved model, recomputing medians and
    thresholds from the scored readings themselves."""
    terms = _terms(spark, base_dir)
    mid = default_model_id(terms) if model_id is None else model_id
    model = models_from_terms(terms, [mid])[0]
    scored = score_with(fill_rolling(_history_features(spark, base_dir)), model)
    out = scored.select("asset_id", "ts", "reading_id", "label", "score", "prediction")
    return _written(spark, out, "score-history", out_dir)


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability of every model row under every saved model."""
    models = models_from_terms(_terms(spark, base_dir))
    rows = model_rows(_history_features(spark, base_dir))
    return score_many(rows, models, ["reading_id"]).select("model_id", "reading_id", "score")


def predict_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class (score > 0.5) of every model row under every saved model."""
    models = models_from_terms(_terms(spark, base_dir))
    rows = model_rows(_history_features(spark, base_dir))
    return score_many(rows, models, ["reading_id"]).select("model_id", "reading_id", "prediction")


def _holdout_report(scored: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Per model: the first ceil(0.2 n) rows with label and score, in hash
    order, and their counts, rates and AUC. A model that can score no row has
    counts of 0 and no rates."""
    usable = scored.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    # The holdout rows feed several jobs (counts, AUC, sizes): materialise once.
    test = holdout_split(usable, "reading_id", by=["model_id"]).where("is_test").checkpoint(eager=True)
    report = E.classifier_report(test, ["model_id"])
    n_test = test.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_test"))
    every = scored.sparkSession.createDataFrame([(m.model_id,) for m in models], "model_id long")
    counts = ["n_test", "tn", "fp", "fn", "tp"]
    return every.join(report.join(n_test, "model_id"), "model_id", "left").select(
        "model_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "precision", "recall", "f1", "auc"
    )


def evaluate_saved_model_holdout(spark: SparkSession, base_dir: str, model_id: int | None = None) -> DataFrame:
    """A saved model measured on the fixed 20% holdout of historical readings."""
    terms = _terms(spark, base_dir)
    mid = default_model_id(terms) if model_id is None else model_id
    model = models_from_terms(terms, [mid])[0]
    rows = fill_rolling(_history_features(spark, base_dir))
    scored = score_many(rows, [model], ["reading_id", "label"])
    return _holdout_report(scored, [model])


def compare_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved model on the same holdout: counts, rates and AUC."""
    models = models_from_terms(_terms(spark, base_dir))
    rows = fill_rolling(_history_features(spark, base_dir))
    return _holdout_report(score_many(rows, models, ["reading_id", "label"]), models)


def live_prediction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset: live readings, how many the default model scores and
    predicts failing, the first predicted failure and the highest score."""
    scored = score_failures(spark, base_dir)
    return scored.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_predicted"),
        F.min(F.when(F.col("prediction") == 1, F.col("ts"))).alias("first_predicted_ts"),
        F.max("score").alias("max_score"),
    ).select(
        "asset_id", "n_readings", "n_scored", "n_predicted",
        F.try_divide(F.col("n_predicted").cast("double"), F.col("n_scored")).alias("predicted_share"),
        "first_predicted_ts", "max_score",
    )


def save_load_model_round_trip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the default model with its statistics, load it in a new session and
    score live readings with the loaded copy."""
    path = model_dir or new_work_dir(spark, "model")
    save_model(spark, saved_model(spark, base_dir), path)
    fresh = spark.newSession()
    loaded = load_model(fresh, path)
    scored = score_live(fresh, read_table(fresh, base_dir, "live_readings"), loaded)
    return scored.select("asset_id", "ts", "reading_id", "score", "prediction")



# ---------------------------------------------------------------- reference SQL


_HISTORY = (
    f"WITH {clean_cte('sensor_readings', 'hist', True)}, {fitted_stats_ctes('hist')}, "
    f"{features_ctes('hist', True, 'stats')}, {FILLED}, {TERMS_WIDE}"
)

_MODEL_ROWS = "model_rows AS (SELECT * FROM filled WHERE label IS NOT NULL AND dev_group IS NOT NULL AND peak IS NOT NULL)"

PREDICT_PROBABILITY_SQL = f"""
{_HISTORY}, {_MODEL_ROWS}
SELECT t.model_id, r.reading_id, {score_sql('r', 't')} AS score
FROM model_rows r CROSS JOIN terms_wide t
"""

PREDICT_CLASS_SQL = f"""
SELECT model_id, reading_id, CAST(score > 0.5::DOUBLE AS INTEGER) AS prediction
FROM ({PREDICT_PROBABILITY_SQL}) AS p
"""

SCORE_HISTORY_RECOMPUTED_SQL = f"""
{_HISTORY}, s AS (
  SELECT r.asset_id, r.ts, r.reading_id, r.label, {score_sql('r', 't')} AS score
  FROM filled r CROSS JOIN terms_wide t WHERE t.model_id = (SELECT min(model_id) FROM model_terms))
SELECT *, CAST(score > 0.5::DOUBLE AS INTEGER) AS prediction FROM s
"""

SCORE_FAILURES_SQL = f"""
WITH {clean_cte('live_readings', 'live', False)},
chosen AS (SELECT min(model_id) AS m FROM model_terms),
{saved_stats_ctes('chosen')}, {features_ctes('live', False, 'stats')}, {FILLED}, {TERMS_WIDE},
s AS (SELECT r.asset_id, r.ts, r.reading_id, r.preset_1, r.preset_2, r.total, r.mean4, r.n_high, r.peak,
             r.std3, r.dev_group, r.dev_global, {score_sql('r', 't')} AS score
      FROM filled r CROSS JOIN terms_wide t WHERE t.model_id = (SELECT m FROM chosen))
SELECT *, CAST(score > 0.5::DOUBLE AS INTEGER) AS prediction FROM s
"""

_HOLDOUT = f"""
usable AS (SELECT * FROM scored WHERE label IS NOT NULL AND score IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY {HASH_ORDER}) AS rk,
                  count(*) OVER (PARTITION BY model_id) AS n FROM usable),
test AS (SELECT * FROM ranked WHERE rk <= ceil(n / 5)),
cm AS (SELECT model_id, count(*) AS n_test,
          count(*) FILTER (WHERE label = 0 AND score <= 0.5::DOUBLE) AS tn,
          count(*) FILTER (WHERE label = 0 AND score > 0.5::DOUBLE) AS fp,
          count(*) FILTER (WHERE label = 1 AND score <= 0.5::DOUBLE) AS fn,
          count(*) FILTER (WHERE label = 1 AND score > 0.5::DOUBLE) AS tp FROM test GROUP BY model_id),
pairs AS (SELECT a.model_id,
            sum(CASE WHEN a.score > b.score THEN 1.0::DOUBLE WHEN a.score = b.score THEN 0.5::DOUBLE ELSE 0::DOUBLE END) AS w
          FROM test a JOIN test b ON a.model_id = b.model_id AND a.label = 1 AND b.label = 0
          GROUP BY a.model_id),
rates AS (SELECT cm.*, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
                 CASE WHEN (tp + fn) > 0 AND (tn + fp) > 0 THEN pairs.w / ((tp + fn) * (tn + fp)) END AS auc
          FROM cm LEFT JOIN pairs ON cm.model_id = pairs.model_id)
SELECT model_id, n_test, tn, fp, fn, tp, precision, recall,
       CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, auc
FROM rates
"""

COMPARE_SAVED_MODELS_SQL = f"""
{_HISTORY}, scored AS (
  SELECT t.model_id, r.reading_id, r.label, {score_sql('r', 't')} AS score
  FROM filled r CROSS JOIN terms_wide t), {_HOLDOUT}
"""

EVALUATE_SAVED_MODEL_HOLDOUT_SQL = f"""
SELECT * FROM ({COMPARE_SAVED_MODELS_SQL}) AS c WHERE model_id = (SELECT min(model_id) FROM model_terms)
"""

LIVE_PREDICTION_SUMMARY_SQL = f"""
SELECT asset_id, count(*) AS n_readings, count(prediction) AS n_scored,
       count(*) FILTER (WHERE prediction = 1) AS n_predicted,
       CASE WHEN count(prediction) > 0 THEN (count(*) FILTER (WHERE prediction = 1)) / count(prediction) END
         AS predicted_share,
       min(ts) FILTER (WHERE prediction = 1) AS first_predicted_ts, max(score) AS max_score
FROM ({SCORE_FAILURES_SQL}) AS s GROUP BY asset_id
"""

SAVE_LOAD_MODEL_ROUND_TRIP_SQL = f"""
SELECT asset_id, ts, reading_id, score, prediction FROM ({SCORE_FAILURES_SQL}) AS s
"""
