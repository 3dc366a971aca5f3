"""Ingestion jobs: validated, deduplicated readings partitioned by date, and
the quarantine of every row not kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.ingest import QUARANTINE_COLUMNS, split_readings, write_by_date
from faultline.plans.sql import NAN_TO_NULL
from faultline.schemas import SENSOR_READINGS
from faultline.sources.storage import new_work_dir
from faultline.sources.tables import read_table

READING_COLUMNS = (
    "reading_id", "asset_id", "file_id", "row_num", "ts", "loaded_at", "preset_1", "preset_2",
    "temperature_c", "pressure_bar", "vibration_x", "vibration_y", "vibration_z", "flow_m3h", "fail",
)


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[str, str]:
    """Read readings with the declared schema (a mismatch fails before any
    output), write ``<out_dir>/readings`` partitioned by reading_date and
    ``<out_dir>/quarantine``. A rerun replaces both."""
    raw = read_table(spark, base_dir, "sensor_readings")
    kept, quarantine = split_readings(raw, read_table(spark, base_dir, "workbooks"))
    readings_path, quarantine_path = f"{out_dir}/readings", f"{out_dir}/quarantine"
    write_by_date(kept, readings_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return readings_path, quarantine_path


def ingest_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, deduplicated readings as written by ingestion."""
    readings_path, _ = run_ingest(spark, base_dir, out_dir or new_work_dir(spark, "ingest"))
    return spark.read.parquet(readings_path).select(*SENSOR_READINGS.fieldNames(), "reading_date")


def quarantine_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw row ingestion does not keep, with its reason."""
    _, quarantine_path = run_ingest(spark, base_dir, out_dir or new_work_dir(spark, "ingest"))
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS, "reason")


INGEST_READINGS_SQL = f"""
WITH v AS (SELECT * FROM sensor_readings
           WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM workbooks)),
r AS (SELECT *, row_number() OVER (PARTITION BY asset_id, ts ORDER BY loaded_at DESC, reading_id DESC) AS rn FROM v)
SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, preset_1, preset_2, {NAN_TO_NULL},
       fail, operator_note, CAST(ts AS DATE) AS reading_date
FROM r WHERE rn = 1
"""

QUARANTINE_READINGS_SQL = """
WITH v AS (SELECT * FROM sensor_readings
           WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM workbooks)),
r AS (SELECT *,
        row_number() OVER (PARTITION BY asset_id, ts ORDER BY loaded_at DESC, reading_id DESC) AS rn,
        first_value(reading_id) OVER (PARTITION BY asset_id, ts ORDER BY loaded_at DESC, reading_id DESC) AS wid
      FROM v)
SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, 'null_ts' AS reason
FROM sensor_readings WHERE ts IS NULL
UNION ALL
SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, 'unknown_file'
FROM sensor_readings WHERE ts IS NOT NULL AND file_id NOT IN (SELECT file_id FROM workbooks)
UNION ALL
SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at,
       CASE WHEN reading_id = wid THEN 'duplicate' ELSE 'superseded' END
FROM r WHERE rn > 1
"""
