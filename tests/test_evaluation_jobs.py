"""Evaluation jobs against DuckDB reference queries, plus the fixed score
fixture with a tie across classes and a score of exactly 0.5."""

import pytest
from pyspark.sql import functions as F
from faultline.plans import evaluation as Q
from tests.compare import check_job

CASES = [
    (Q.threshold_sweep, Q.THRESHOLD_SWEEP_SQL, ["run_id", "threshold"]),
    (Q.confusion_counts, Q.CONFUSION_COUNTS_SQL, ["run_id"]),
    (Q.precision_recall_f1, Q.PRECISION_RECALL_F1_SQL, ["run_id"]),
    (Q.decision_point, Q.DECISION_POINT_SQL, ["run_id"]),
    (Q.roc_auc, Q.ROC_AUC_SQL, ["run_id"]),
    (Q.roc_curve_points, Q.ROC_CURVE_POINTS_SQL, ["run_id", "point"]),
    (Q.class_score_summary, Q.CLASS_SCORE_SUMMARY_SQL, ["run_id", "label"]),
    (Q.score_histograms, Q.SCORE_HISTOGRAMS_SQL, ["run_id", "label", "bin"]),
    (Q.evaluate_classifier, Q.EVALUATE_CLASSIFIER_SQL, ["run_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, scale, job, sql, key):
    check_job(spark, job, sql, root / scale, key)


def test_approx_auc_close_to_exact(spark, root):
    base = str(root / "sf0.01")
    exact = {r["run_id"]: r["auc"] for r in Q.roc_auc(spark, base).collect()}
    approx = {r["run_id"]: r["auc"] for r in Q.approx_roc_auc(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - v) <= 0.005


@pytest.fixture()
def fixture_scores(spark):
    pos = [0.95, 0.85, 0.7, 0.5, 0.3]
    neg = [0.7, 0.6, 0.4, 0.2, 0.1]
    rows = [(1, 1, s) for s in pos] + [(1, 0, s) for s in neg]
    rows += [(1, None, 0.9), (1, 1, float("nan")), (1, 0, None)]  # ignored rows
    return spark.createDataFrame(rows, "run_id long, label int, score double")


def test_approximate_auc_holds_on_crowded_scores(spark, scratch):
    """Low scores close together and one outlier: the binned area stays near the exact one."""
    n = 40_000
    score = F.when(F.col("id") == 0, 1.0).otherwise(0.01 + 1e-6 * (F.col("id") * 7919 % n) + F.when(F.col("id") % 4 == 0, 0.012).otherwise(0.0))
    rows = spark.range(n).select(F.lit(1).cast("long").alias("run_id"), F.col("id").alias("reading_id"), (F.col("id") % 4 == 0).cast("int").alias("label"), score.alias("score"))
    rows.write.parquet(f"{scratch}/holdout_scores.parquet")
    exact, near = (job(spark, scratch).first().auc for job in (Q.roc_auc, Q.approx_roc_auc))
    assert 0.6 < exact < 0.95 and abs(exact - near) < 0.005
