"""Continuous scoring of live readings with a saved model.

Each micro-batch is merged into a keyed table of live readings. For every
asset in the batch, readings from its earliest new time onward are scored
again -- with the four readings before it as window context -- because a late
or corrected reading changes the rolling windows of the readings after it.
The new scores replace the old ones in a keyed predictions table, so the
final table equals scoring all live readings at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faultline.operators.features import apply_baselines, fill_rolling, with_sensor_stats, with_series_features
from faultline.operators.scoring import score_with
from faultline.operators.upsert import DATE, KeyedReadings
from faultline.schemas import LIVE_READINGS
from faultline.sources.models import SavedModel

LIVE_COLUMNS = [f for f in LIVE_READINGS.fieldNames() if f != "operator_note"]
LIVE_SCHEMA = LIVE_READINGS.__class__([LIVE_READINGS[f] for f in LIVE_COLUMNS])
PRED_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("scored_in", T.LongType()),
    ]
)
# Rows before the earliest changed reading that the features look back on.
CONTEXT_ROWS = 4


def rescore(readings: DataFrame, changed: DataFrame, saved: SavedModel, batch_id: int) -> DataFrame:
    """Scores of the readings from each changed asset's earliest changed time
    onward. ``readings`` carries ``reading_date``; ``changed`` has asset_id
    and ``_from`` (that time).

    The context rows (the last few before ``_from``) are found without
    ranking an asset's whole history: rows per asset and day form a small
    table, a window over it finds the latest days that hold enough rows, and
    only rows of those days are ranked."""
    r = readings.join(changed, "asset_id", "inner")
    later = r.where(F.col("ts") >= F.col("_from")).drop(DATE)
    older = r.where(F.col("ts") < F.col("_from"))
    per_day = older.groupBy("asset_id", DATE).agg(F.count(F.lit(1)).alias("_n"))
    wd = Window.partitionBy("asset_id").orderBy(F.col(DATE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_day = per_day.withColumn("_after", F.coalesce(F.sum("_n").over(wd), F.lit(0))).where(
        F.col("_after") < CONTEXT_ROWS
    ).groupBy("asset_id").agg(F.min(DATE).alias("_since"))
    recent = older.join(first_day, "asset_id", "inner").where(F.col(DATE) >= F.col("_since")).drop(DATE, "_since")
    w = Window.partitionBy("asset_id").orderBy(F.col("ts").desc())
    before = recent.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= CONTEXT_ROWS).drop("_k")
    part = later.withColumn("_ctx", F.lit(False)).unionByName(before.withColumn("_ctx", F.lit(True)))
    feats = with_series_features(with_sensor_stats(part), ("asset_id",), "ts", with_label=False)
    scored = score_with(fill_rolling(apply_baselines(feats, saved.baselines)), saved.model)
    return scored.where(~F.col("_ctx")).select(
        "asset_id", "ts", "reading_id", "score", "prediction", F.lit(batch_id).cast("long").alias("scored_in")
    )


def start_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    saved: SavedModel,
    work_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    readings = KeyedReadings(spark, f"{work_dir}/readings", LIVE_SCHEMA)
    preds = KeyedReadings(spark, f"{work_dir}/predictions", PRED_SCHEMA, version=("scored_in",), sensors=())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id}"
        if tag in preds.state(refresh=True)["batches"]:
            return
        batch = batch.where(F.col("ts").isNotNull()).persist()
        if tag not in readings.state(refresh=True)["batches"]:
            readings.merge(batch, tag)
        changed = batch.groupBy("asset_id").agg(F.min("ts").alias("_from"))
        stored = readings.read().select(*LIVE_COLUMNS, DATE)
        preds.merge(rescore(stored, changed, saved, batch_id), tag)
        batch.unpersist()

    stream = spark.readStream.schema(LIVE_READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def predictions(spark: SparkSession, work_dir: str) -> DataFrame:
    preds = KeyedReadings(spark, f"{work_dir}/predictions", PRED_SCHEMA, version=("scored_in",), sensors=())
    return preds.read().select("asset_id", "ts", "reading_id", "score", "prediction")
