"""Clean readings: drop rows without a time, keep the latest version of each
(asset, time) key, and normalise NaN sensors to NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline import SENSORS
from faultline.functions.rowwise import nan_to_null

KEY = ("asset_id", "ts")
VERSION = ("loaded_at", "reading_id")


def normalise_sensors(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """NaN sensor values become NULL."""
    return df.withColumns({s: nan_to_null(s) for s in sensors if s in df.columns})


def latest_per_key(
    df: DataFrame, key: Sequence[str] = KEY, version: Sequence[str] = VERSION
) -> DataFrame:
    """One row per ``key``: the row with the largest ``version`` tuple.

    Written as a grouped maximum rather than a ranking window so that Spark
    combines map-side: a key with a huge number of identical copies collapses
    in each input task before the shuffle instead of landing in one task. The version
    leads the compared row, so every value is shuffled once.
    """
    rest = [c for c in df.columns if c not in {*key, *version}]
    row = F.struct(*[F.col(f"`{c}`") for c in [*(v for v in version if v not in key), *rest]])
    picked = df.groupBy(*key).agg(F.max(row).alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in df.columns])


def clean_readings(df: DataFrame, sensors: Sequence[str] = SENSORS, columns: Sequence[str] | None = None) -> DataFrame:
    """Readings with a time, one per (asset_id, ts) -- latest ``loaded_at``, then
    largest ``reading_id`` -- with NaN sensors as NULL.

    ``columns`` limits the output (key and version columns are always kept);
    the whole row travels through the deduplication as one value, so naming
    the needed columns is what lets the scan read only those."""
    if columns is not None:
        keep = [c for c in df.columns if c in set(columns) | set(KEY) | set(VERSION)]
        df = df.select(*keep)
    return latest_per_key(normalise_sensors(df.where(F.col("ts").isNotNull()), sensors))


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
