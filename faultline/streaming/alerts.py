"""Failure alerts: one per maximal run of consecutive readings of an asset
predicted to fail. A reading predicted 0 or not scored ends a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.series import with_neighbours


def failure_alerts(predictions: DataFrame) -> DataFrame:
    """Alerts from (asset_id, ts, score, prediction) rows. Within a run the
    position in the series and the running count of predicted failures rise
    together, so their difference labels the run."""
    df = predictions.withColumn("_p", F.coalesce((F.col("prediction") == 1).cast("int"), F.lit(0)))
    nb = with_neighbours(df, ["asset_id"], "ts", running=["_p"])
    runs = nb.where(F.col("_p") == 1).withColumn("_run", F.col("_pos") - F.col("_p_run"))
    return runs.groupBy("asset_id", "_run").agg(
        F.min("ts").alias("alert_start"),
        F.max("ts").alias("alert_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("score").alias("max_score"),
    ).drop("_run")
