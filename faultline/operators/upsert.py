"""A keyed readings table that merges batches: each (asset_id, ts) keeps the
row with the latest ``loaded_at``, then the largest ``reading_id``, whatever
order the batches arrive in.

Layout under the table's root folder:

* ``v<seq>/reading_date=<date>/`` -- the rows of one date as written by merge
  number ``seq``; a merge rewrites only the dates its batch touches;
* ``_commits/`` -- one JSON record per committed merge: the current folder of
  every date, the batches merged so far and a caller-defined ``mark``.

A merge writes new folders first and commits last. Readers see only the last
committed record, so a merge stopped before its commit changes nothing
visible, and rerunning it gives the same table. Nothing is ever overwritten in
place, which also lets a merge read the dates it replaces.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import SENSORS
from faultline.operators.cleaning import latest_per_key, normalise_sensors, utc_date

DATE = "reading_date"
_DATE_COPY = "_reading_date"


@dataclass
class KeyedReadings:
    """A keyed readings table rooted at ``path`` with the columns of ``schema``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...] = ("asset_id", "ts")
    version: tuple[str, ...] = ("loaded_at", "reading_id")
    sensors: tuple[str, ...] = SENSORS
    _state: dict | None = None

    @property
    def commit_path(self) -> str:
        return f"{self.path}/_commits"

    def state(self, refresh: bool = False) -> dict:
        """The last committed record: {"seq", "dates": {date: folder}, "batches", "mark"}.
        Read from storage once, then kept up to date by this object's commits."""
        if self._state is not None and not refresh:
            return self._state
        try:
            rows = self.spark.read.text(self.commit_path).collect()
        except AnalysisException:
            rows = []
        records = [json.loads(r[0]) for r in rows]
        empty = {"seq": 0, "dates": {}, "batches": [], "mark": None}
        self._state = max(records, key=lambda r: r["seq"]) if records else empty
        return self._state

    def _file_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(_DATE_COPY, T.DateType())])

    def read(self, dates: Sequence[str] | None = None, state: dict | None = None) -> DataFrame:
        """Committed rows (of ``dates`` only, when given), with ``reading_date``."""
        st = state or self.state()
        folders = [f for d, f in sorted(st["dates"].items()) if dates is None or d in set(dates)]
        if not folders:
            return self.spark.createDataFrame([], self._file_schema()).withColumnRenamed(_DATE_COPY, DATE)
        return self.spark.read.schema(self._file_schema()).parquet(*folders).withColumnRenamed(_DATE_COPY, DATE)

    def merge(self, batch: DataFrame, batch_id: str | Sequence[str], dates: Sequence[str] | None = None,
              mark=None) -> dict:
        """Merge ``batch`` (the table's columns, ``ts`` non-NULL) and commit.
        ``batch`` may hold several batches (``batch_id`` then lists them):
        merging is associative, so one commit of several batches leaves the
        same table as committing them one by one. ``dates`` are the batch's
        reading dates when the caller knows them. Returns the new record."""
        st = self.state()
        cols = self.schema.fieldNames()
        incoming = normalise_sensors(batch.select(*cols), self.sensors).withColumn(DATE, utc_date("ts"))
        if dates is None:
            dates = [str(r[0]) for r in incoming.select(DATE).distinct().collect()]
        dates = sorted(str(d) for d in dates)
        seq = st["seq"] + 1
        folder = f"{self.path}/v{seq}-{uuid.uuid4().hex[:8]}"
        if dates:
            stored = self.read(dates, st).select(*cols, DATE)
            merged = latest_per_key(stored.unionByName(incoming), self.key, self.version).select(*cols, DATE)
            (merged.withColumn(_DATE_COPY, F.col(DATE)).repartition(DATE)
             .write.mode("overwrite").partitionBy(DATE).parquet(folder))
        record = {
            "seq": seq,
            "dates": {**st["dates"], **{d: f"{folder}/{DATE}={d}" for d in dates}},
            "batches": [*st["batches"], *([batch_id] if isinstance(batch_id, str) else batch_id)],
            "mark": st["mark"] if mark is None else mark,
        }
        self._commit(record)
        return record

    def _commit(self, record: dict) -> None:
        (self.spark.createDataFrame([(json.dumps(record),)], "v string").coalesce(1)
         .write.mode("append").text(self.commit_path))
        self._state = record
