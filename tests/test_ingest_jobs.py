"""Ingestion and quarantine against DuckDB reference queries, and the
invariant between them: kept plus quarantined rows are exactly the input."""

import pytest
from pyspark.sql import functions as F

from faultline.operators.ingest import replicate, split_readings
from faultline.plans import ingest as Q
from faultline.sources.tables import SchemaMismatch, check_schema
from faultline.schemas import SENSOR_READINGS
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_reference_sql(spark, root, scale, scratch):
    base = root / scale
    got = Q.ingest_readings(spark, str(base), scratch + "/a").toPandas()
    want = duck(base).execute(Q.INGEST_READINGS_SQL).df()
    assert_frames_match(got, want, ["asset_id", "ts"])
    again = Q.ingest_readings(spark, str(base), scratch + "/a").count()
    assert again == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_matches_reference_sql(spark, root, scale, scratch):
    base = root / scale
    got = Q.quarantine_readings(spark, str(base), scratch).toPandas()
    want = duck(base).execute(Q.QUARANTINE_READINGS_SQL).df()
    assert_frames_match(got, want)
    kept = spark.read.parquet(scratch + "/readings").count()
    raw = spark.read.parquet(str(base / "sensor_readings.parquet")).count()
    assert kept + len(got) == raw


def test_schema_mismatch_fails_before_output(spark):
    df = spark.createDataFrame([(1, "x")], "reading_id long, asset_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SENSOR_READINGS, "sensor_readings")


def test_replicate_emits_exact_counts(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, 25)], "k long, n long")
    out = replicate(df, "n", ["k"], chunk=4).groupBy("k").count().orderBy("k").collect()
    assert [(r.k, r["count"]) for r in out] == [(2, 1), (3, 7), (4, 25)]


def test_many_copies_of_one_key(spark):
    # made-up readings: one key sent 50 times, plus a later correction
    base = {"reading_id": 1, "asset_id": 9, "file_id": 5, "row_num": 1, "loaded_at": "2025-01-02 00:00:00"}
    rows = [dict(base) for _ in range(50)] + [dict(base, reading_id=2, loaded_at="2025-01-03 00:00:00")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SENSOR_READINGS.fields)
    raw = spark.createDataFrame(
        [(r["reading_id"], r["asset_id"], r["file_id"], r["row_num"], None, None, 1, 1,
          1.0, float("nan"), None, 2.0, 3.0, 4.0, False, None) for r in rows], schema,
    ).withColumn("ts", F.lit("2025-01-01 00:00:00").cast("timestamp")).withColumn(
        "loaded_at", F.when(F.col("reading_id") == 1, F.lit("2025-01-02").cast("timestamp")).otherwise(
            F.lit("2025-01-03").cast("timestamp")))
    wb = spark.createDataFrame([(5,)], "file_id long")
    kept, q = split_readings(raw, wb)
    assert [r.reading_id for r in kept.collect()] == [2]
    assert kept.collect()[0].pressure_bar is None
    reasons = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    assert reasons == {"superseded": 50}
