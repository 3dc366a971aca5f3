"""Keyed merges: day-by-day upsert and restartable incremental ingestion
equal the latest version of every key, whatever the batch order."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faultline.operators.upsert import KeyedReadings
from faultline.plans import upserts as Q
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_matches_reference_sql(spark, root, scale, scratch):
    got = Q.upsert_latest_readings(spark, str(root / scale), scratch, days_per_commit=16).toPandas()
    want = duck(root / scale).execute(Q.UPSERT_LATEST_READINGS_SQL).df()
    assert_frames_match(got, want, ["asset_id", "ts"])


def test_incremental_with_stops_matches_reference_sql(spark, root, scratch):
    base = root / "sf0.001"
    got = Q.incremental_ingest_restart(spark, str(base), work_dir=scratch, stop_runs=(0, 2)).toPandas()
    want = duck(base).execute(Q.INCREMENTAL_INGEST_RESTART_SQL).df()
    assert_frames_match(got, want, ["asset_id", "ts"])


def test_merge_order_does_not_matter_and_stop_leaves_state(spark, scratch):
    schema = Q.UPSERT_SCHEMA
    cols = schema.fieldNames()

    def rows(specs):
        data = [(rid, 1, 1, 1, datetime(2025, 1, 1, h), datetime(2025, 1, 2, lo), 1, 1,
                 float(rid), None, None, None, None, None, False) for rid, h, lo in specs]
        return spark.createDataFrame(data, schema)

    a = rows([(1, 0, 5), (2, 1, 5)])
    b = rows([(3, 0, 6), (4, 1, 4)])
    t1 = KeyedReadings(spark, scratch + "/t1", schema)
    t1.merge(a, "a")
    t1.merge(b, "b")
    t2 = KeyedReadings(spark, scratch + "/t2", schema)
    t2.merge(b, "b")
    t2.merge(a, "a")
    got1 = sorted(r.reading_id for r in t1.read().collect())
    got2 = sorted(r.reading_id for r in t2.read().collect())
    assert got1 == got2 == [2, 3]
    state = t1.state()
    stopped = KeyedReadings(spark, scratch + "/t1", schema)
    stopped._commit = lambda record: None
    stopped.merge(rows([(9, 0, 9)]), "c")
    assert t1.state() == state
    assert sorted(r.reading_id for r in t1.read().select(*cols).collect()) == [2, 3]
    assert t1.read().where(F.col("reading_id") == 9).count() == 0


def test_small_commits_equal_catch_up(spark, root, scratch):
    base = str(root / "sf0.001")
    one = Q.upsert_latest_readings(spark, base, scratch + "/one", days_per_commit=8)
    many = Q.upsert_latest_readings(spark, base, scratch + "/many", days_per_commit=1000)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
