"""Per-reading jobs against their DuckDB reference queries, on the smallest
scale, the dirty copy of the tables and a mid-size scale."""

import pytest

from faultline.plans import readings as Q
from tests.compare import check_job

CASES = [
    (Q.recode_fail, Q.RECODE_FAIL_SQL, None),
    (Q.select_sensor_columns, Q.SELECT_SENSOR_COLUMNS_SQL, None),
    (Q.row_total, Q.ROW_TOTAL_SQL, ["reading_id"]),
    (Q.row_peak, Q.ROW_PEAK_SQL, ["reading_id"]),
    (Q.row_spread, Q.ROW_SPREAD_SQL, ["reading_id"]),
    (Q.reading_sensor_stats, Q.READING_SENSOR_STATS_SQL, ["asset_id", "ts"]),
    (Q.failure_label, Q.FAILURE_LABEL_SQL, ["asset_id", "ts"]),
    (Q.next_fail, Q.NEXT_FAIL_SQL, ["asset_id", "ts"]),
    (Q.first_difference_total, Q.FIRST_DIFFERENCE_TOTAL_SQL, ["asset_id", "ts"]),
    (Q.rolling_delta_sum4, Q.ROLLING_DELTA_SUM4_SQL, ["asset_id", "ts"]),
    (Q.rolling_mean4, Q.ROLLING_MEAN4_SQL, ["asset_id", "ts"]),
    (Q.rolling_std3, Q.ROLLING_STD3_SQL, ["asset_id", "ts"]),
    (Q.global_total_median, Q.GLOBAL_TOTAL_MEDIAN_SQL, None),
    (Q.preset_total_medians, Q.PRESET_TOTAL_MEDIANS_SQL, ["preset_1", "preset_2"]),
    (Q.sensor_thresholds, Q.SENSOR_THRESHOLDS_SQL, ["sensor"]),
    (Q.sensor_quantile_flags, Q.SENSOR_QUANTILE_FLAGS_SQL, ["asset_id", "ts"]),
    (Q.high_sensor_count, Q.HIGH_SENSOR_COUNT_SQL, ["asset_id", "ts"]),
    (Q.select_flag_columns, Q.SELECT_FLAG_COLUMNS_SQL, ["asset_id", "ts"]),
    (Q.deviation_from_global_median, Q.DEVIATION_FROM_GLOBAL_MEDIAN_SQL, ["asset_id", "ts"]),
    (Q.deviation_from_preset_median, Q.DEVIATION_FROM_PRESET_MEDIAN_SQL, ["asset_id", "ts"]),
    (Q.fit_feature_baselines, Q.FIT_FEATURE_BASELINES_SQL, ["kind", "preset_1", "preset_2", "sensor"]),
    (Q.failure_features, Q.FAILURE_FEATURES_SQL, ["asset_id", "ts"]),
    (Q.model_input_matrix, Q.MODEL_INPUT_MATRIX_SQL, ["reading_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, scale, job, sql, key):
    check_job(spark, job, sql, root / scale, key)


@pytest.mark.parametrize(
    "job,sql,key",
    [(Q.failure_features, Q.FAILURE_FEATURES_SQL, ["asset_id", "ts"])],
    ids=["failure_features"],
)
def test_features_mid_scale(spark, root, job, sql, key):
    check_job(spark, job, sql, root / "sf0.01", key)


@pytest.mark.parametrize("job", [Q.reading_sensor_stats, Q.first_difference_total, Q.rolling_mean4, Q.approx_global_median])
def test_jobs_read_only_the_columns_they_use(spark, root, job):
    plan = job(spark, str(root / "sf0.001"))._jdf.queryExecution().toString()
    scans = plan[plan.index("== Physical Plan"):]
    assert "ReadSchema" in scans and "operator_note" not in scans
