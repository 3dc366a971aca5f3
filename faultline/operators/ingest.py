"""Ingestion of raw readings: validate, keep the latest version of each
(asset, time) key, and list every row not kept with its reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline import SENSORS
from faultline.operators.cleaning import KEY, normalise_sensors, utc_date

# Known workbook ids are broadcast to the readings up to this many ids.
BROADCAST_FILES_LIMIT = 10_000_000
# Rows emitted per task slice when a group's rejected copies are listed.
REPLICATE_CHUNK = 100_000

QUARANTINE_COLUMNS = ("reading_id", "asset_id", "file_id", "row_num", "ts", "loaded_at")


def known_files(workbooks: DataFrame) -> DataFrame:
    ids = workbooks.select("file_id").where(F.col("file_id").isNotNull()).distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_FILES_LIMIT else ids


def replicate(df: DataFrame, n_col: str, keys: Sequence[str], chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``n_col`` times (0 or more). Large counts are first cut
    into slices of ``chunk`` that are spread over tasks, so no task emits more
    than ``chunk`` copies of one row."""
    n = F.col(n_col)
    sliced = df.where(n > 0).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    ).repartition(*keys, "_slice")
    count = F.least(F.lit(chunk).cast("long"), n - F.col("_slice") * F.lit(chunk))
    return sliced.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), count))).drop("_slice", "_i", n_col)


def split_readings(raw: DataFrame, workbooks: DataFrame, sensors: Sequence[str] = SENSORS) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantine) of raw readings.

    kept: rows with a time and a known workbook, one per (asset_id, ts) -- the
    latest ``loaded_at``, then the largest ``reading_id`` -- NaN sensors as NULL,
    plus ``reading_date`` (UTC).

    quarantine: every other input row with a reason, first match wins:
    ``null_ts``, ``unknown_file``, ``duplicate`` (a further copy of the kept
    row) or ``superseded``. Copies are counted with a map-side combined
    aggregate, so a key with a huge number of copies never lands in one task.
    """
    files = known_files(workbooks)
    has_ts = raw.where(F.col("ts").isNotNull())
    null_ts = raw.where(F.col("ts").isNull()).select(*QUARANTINE_COLUMNS, F.lit("null_ts").alias("reason"))
    unknown = has_ts.join(files, "file_id", "left_anti").select(
        *QUARANTINE_COLUMNS, F.lit("unknown_file").alias("reason")
    )
    valid = has_ts.join(files, "file_id", "left_semi").select(*raw.columns)
    versions = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc(), F.col("reading_id").desc())
    # Kept rows and quarantine both come from here: materialise once.
    ranked = versions.withColumn("_rk", F.row_number().over(w)).checkpoint(eager=True)
    kept = normalise_sensors(ranked.where(F.col("_rk") == 1).drop("_rk", "_copies"), sensors)
    kept = kept.withColumn("reading_date", utc_date("ts"))
    rejected = ranked.select(
        *QUARANTINE_COLUMNS,
        F.when(F.col("_rk") == 1, F.lit("duplicate")).otherwise(F.lit("superseded")).alias("reason"),
        F.when(F.col("_rk") == 1, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_n"),
    )
    quarantine = null_ts.unionByName(unknown).unionByName(replicate(rejected, "_n", ["reading_id", "reason"]))
    return kept, quarantine


def write_by_date(df: DataFrame, path: str, date_col: str = "reading_date") -> None:
    """Replace ``path`` with ``df`` partitioned by ``date_col``. Rows are range
    partitioned by date (then asset) first, so each task writes few date
    folders and a busy date is still split over several tasks."""
    df.repartitionByRange(date_col, "asset_id").write.mode("overwrite").partitionBy(date_col).parquet(path)
