"""Batch-by-batch merges of readings into a keyed table, and incremental
ingestion that resumes from its last committed mark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.cleaning import utc_date
from faultline.operators.upsert import DATE, KeyedReadings
from faultline.schemas import SENSOR_READINGS
from faultline.sources.storage import new_work_dir
from faultline.sources.tables import read_table

UPSERT_COLUMNS = [f for f in SENSOR_READINGS.fieldNames() if f != "operator_note"]
UPSERT_SCHEMA = SENSOR_READINGS.__class__([SENSOR_READINGS[f] for f in UPSERT_COLUMNS])


def _uploaded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a time from known workbooks, with the workbook's upload
    time and UTC upload day."""
    r = read_table(spark, base_dir, "sensor_readings").where(F.col("ts").isNotNull())
    w = read_table(spark, base_dir, "workbooks").select("file_id", "uploaded_at")
    return r.join(F.broadcast(w) if w.count() <= 10_000_000 else w, "file_id", "inner").select(
        *UPSERT_COLUMNS, "uploaded_at", utc_date("uploaded_at").alias("upload_day")
    )


def _stage_by_day(spark: SparkSession, rows: DataFrame, work: str) -> tuple[DataFrame, dict]:
    """Write the rows once partitioned by upload day, so every batch read is
    a partition-pruned scan; return them with each day's reading dates."""
    rows.repartition("upload_day").write.mode("overwrite").partitionBy("upload_day").parquet(f"{work}/by_day")
    staged = spark.read.parquet(f"{work}/by_day")
    pairs = staged.select("upload_day", utc_date("ts").alias(DATE)).distinct().collect()
    days: dict = {}
    for r in pairs:
        days.setdefault(r["upload_day"], []).append(str(r[DATE]))
    return staged, days


# Day batches merged per commit when replaying a backlog of days.
CATCH_UP_DAYS = 64


def upsert_latest_readings(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           days_per_commit: int = CATCH_UP_DAYS) -> DataFrame:
    """Merge readings batch by batch -- one batch per UTC upload day, in
    upload order -- into a table keyed by (asset_id, ts); each key keeps its
    latest version. A daily run merges its one day; replaying a backlog
    merges ``days_per_commit`` consecutive days per commit, which leaves the
    same table as merging them one at a time."""
    work = work_dir or new_work_dir(spark, "upsert")
    staged, days = _stage_by_day(spark, _uploaded_readings(spark, base_dir), work)
    table = KeyedReadings(spark, f"{work}/table", UPSERT_SCHEMA)
    ordered = sorted(days)
    for lo in range(0, len(ordered), max(1, days_per_commit)):
        group = ordered[lo:lo + max(1, days_per_commit)]
        batch = staged.where(F.col("upload_day").isin(group))
        dates = sorted({d for day in group for d in days[day]})
        table.merge(batch, [str(d) for d in group], dates)
    return table.read().select(*UPSERT_COLUMNS)


def default_cutoffs(spark: SparkSession, base_dir: str, runs: int = 4) -> list[datetime]:
    """``runs`` rising cutoffs spread over the upload times, the last at the
    latest upload."""
    w = read_table(spark, base_dir, "workbooks")
    qs = [i / runs for i in range(1, runs)]
    r = w.agg(F.percentile_approx("uploaded_at", F.array(*[F.lit(q) for q in qs]), 1000).alias("q"),
              F.max("uploaded_at").alias("hi")).collect()[0]
    return sorted(set([*r["q"], r["hi"]]))


def ingest_run(spark: SparkSession, staged: DataFrame, table: KeyedReadings, cutoff: datetime,
               days: dict | None = None, stop_before_commit: bool = False) -> dict:
    """One incremental run: merge rows of workbooks uploaded after the
    committed mark and at most ``cutoff``, then commit ``cutoff`` as the new
    mark together with the data. With ``stop_before_commit`` the run stops
    after writing its data, as a crash would."""
    st = table.state()
    mark = datetime.fromisoformat(st["mark"]) if st["mark"] else None
    window = F.col("uploaded_at") <= F.lit(cutoff)
    if mark is not None:
        window = window & (F.col("uploaded_at") > F.lit(mark))
    batch = staged.where(window)
    if stop_before_commit:
        table._commit = lambda record: None
        try:
            return table.merge(batch, f"run-{cutoff.isoformat()}", mark=cutoff.isoformat())
        finally:
            del table._commit
    return table.merge(batch, f"run-{cutoff.isoformat()}", mark=cutoff.isoformat())


def incremental_ingest_restart(spark: SparkSession, base_dir: str, cutoffs: Sequence[datetime] | None = None,
                               work_dir: str | None = None, stop_runs: Sequence[int] = (1,)) -> DataFrame:
    """Ingest workbooks run by run up to each cutoff, resuming from the last
    committed mark. Runs listed in ``stop_runs`` are first stopped before
    their commit and then rerun, to show that no row is lost or doubled."""
    work = work_dir or new_work_dir(spark, "incremental")
    cutoffs = list(cutoffs or default_cutoffs(spark, base_dir))
    rows = _uploaded_readings(spark, base_dir)
    rows.write.mode("overwrite").parquet(f"{work}/source")
    staged = spark.read.parquet(f"{work}/source")
    table = KeyedReadings(spark, f"{work}/table", UPSERT_SCHEMA)
    for i, cutoff in enumerate(cutoffs):
        if i in set(stop_runs):
            ingest_run(spark, staged, table, cutoff, stop_before_commit=True)
        ingest_run(spark, staged, table, cutoff)
    result = table.read().select(*UPSERT_COLUMNS)
    uploads = read_table(spark, base_dir, "workbooks").select("file_id", F.col("uploaded_at").alias("file_uploaded_at"))
    return result.join(uploads, "file_id", "left").select(*UPSERT_COLUMNS, "file_uploaded_at")


UPSERT_LATEST_READINGS_SQL = """
WITH v AS (SELECT * FROM sensor_readings
           WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM workbooks)),
r AS (SELECT *, row_number() OVER (PARTITION BY asset_id, ts ORDER BY loaded_at DESC, reading_id DESC) AS rn FROM v)
SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, preset_1, preset_2,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
       CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
       CASE WHEN isnan(vibration_x) THEN NULL ELSE vibration_x END AS vibration_x,
       CASE WHEN isnan(vibration_y) THEN NULL ELSE vibration_y END AS vibration_y,
       CASE WHEN isnan(vibration_z) THEN NULL ELSE vibration_z END AS vibration_z,
       CASE WHEN isnan(flow_m3h) THEN NULL ELSE flow_m3h END AS flow_m3h, fail
FROM r WHERE rn = 1
"""

INCREMENTAL_INGEST_RESTART_SQL = f"""
SELECT u.*, w.uploaded_at AS file_uploaded_at
FROM ({UPSERT_LATEST_READINGS_SQL}) AS u LEFT JOIN workbooks w ON u.file_id = w.file_id
"""
