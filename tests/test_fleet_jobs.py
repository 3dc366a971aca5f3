"""Fleet reports against DuckDB reference queries."""

import pytest

from faultline.plans import drift
from faultline.plans import fleet as Q
from tests.compare import check_job

CASES = [
    (drift.feature_drift_by_regime, drift.FEATURE_DRIFT_BY_REGIME_SQL, ["preset_1", "preset_2", "month", "sensor"]),
    (Q.failure_episodes, Q.FAILURE_EPISODES_SQL, ["asset_id", "episode_start"]),
    (Q.failure_share_by_site_type, Q.FAILURE_SHARE_BY_SITE_TYPE_SQL, ["site", "equipment_type"]),
    (Q.preset_regime_summary, Q.PRESET_REGIME_SUMMARY_SQL, ["preset_1", "preset_2"]),
    (Q.sensor_quality_profile, Q.SENSOR_QUALITY_PROFILE_SQL, ["asset_id", "sensor"]),
    (Q.asset_reading_summary, Q.ASSET_READING_SUMMARY_SQL, ["asset_id"]),
    (Q.workbook_row_audit, Q.WORKBOOK_ROW_AUDIT_SQL, ["file_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root, scale, job, sql, key):
    check_job(spark, job, sql, root / scale, key)


def test_label_cleaning(spark):
    from pyspark.sql import functions as F

    from faultline.functions.rowwise import clean_label

    df = spark.createDataFrame([("  North Field 　",), (" PUMP\t",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_label(F.col("s"))).collect()]
    assert got == ["north field", "pump", None]
