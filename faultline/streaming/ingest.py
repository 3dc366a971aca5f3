"""Continuous ingestion: landed reading files are read as a stream; each
micro-batch sends rows without a time and rows of unknown workbooks to quarantine
and merges the rest into the keyed readings table.

Progress lives in the stream's checkpoint, the table's state in its commit
records. A micro-batch replayed after a restart is skipped when its id is
already committed, and merging is idempotent anyway, so restarts neither lose
nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators.ingest import known_files
from faultline.operators.upsert import KeyedReadings
from faultline.schemas import SENSOR_READINGS

TABLE_COLUMNS = [f for f in SENSOR_READINGS.fieldNames() if f != "operator_note"]
TABLE_SCHEMA = SENSOR_READINGS.__class__([SENSOR_READINGS[f] for f in TABLE_COLUMNS])


def start_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    workbooks: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source_dir``.

    Rows without a time, and rows of files that are not in ``workbooks``, go to ``quarantine_dir``."""
    known = known_files(workbooks).select("file_id", F.lit(True).alias("known"))
    table = KeyedReadings(spark, table_dir, TABLE_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id}"
        if tag in table.state(refresh=True)["batches"]:
            return
        columns = batch.columns
        batch = batch.join(known, "file_id", "left").persist()
        sound = F.col("ts").isNotNull() & F.col("known").isNotNull()
        batch.where(~sound).select(*columns).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        table.merge(batch.where(sound).select(*columns), tag)
        batch.unpersist()

    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return KeyedReadings(spark, table_dir, TABLE_SCHEMA).read().select(*TABLE_COLUMNS)
