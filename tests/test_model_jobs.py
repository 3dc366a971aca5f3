"""Scoring jobs with saved models against DuckDB reference queries."""

import pytest

from faultline.plans import models as Q
from tests.compare import check_job

CASES = [
    (Q.predict_probability, Q.PREDICT_PROBABILITY_SQL, ["model_id", "reading_id"]),
    (Q.predict_class, Q.PREDICT_CLASS_SQL, ["model_id", "reading_id"]),
    (Q.score_history_recomputed, Q.SCORE_HISTORY_RECOMPUTED_SQL, ["asset_id", "ts"]),
    (Q.score_failures, Q.SCORE_FAILURES_SQL, ["asset_id", "ts"]),
    (Q.compare_saved_models, Q.COMPARE_SAVED_MODELS_SQL, ["model_id"]),
    (Q.evaluate_saved_model_holdout, Q.EVALUATE_SAVED_MODEL_HOLDOUT_SQL, ["model_id"]),
    (Q.live_prediction_summary, Q.LIVE_PREDICTION_SUMMARY_SQL, ["asset_id"]),
    (Q.save_load_model_round_trip, Q.SAVE_LOAD_MODEL_ROUND_TRIP_SQL, ["asset_id", "ts"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, scale, job, sql, key):
    check_job(spark, job, sql, root / scale, key, rtol=1e-9, atol=1e-12)
