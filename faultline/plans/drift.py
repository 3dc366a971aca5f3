"""How far live sensor values have moved from the data a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import SENSORS
from faultline.operators.cleaning import clean_readings, utc_date
from faultline.operators.quantiles import exact_quantiles
from faultline.plans.sql import clean_cte
from faultline.sources.tables import read_table

REGIME = ["preset_1", "preset_2"]


def _values(readings: DataFrame, month: F.Column) -> DataFrame:
    """One row per regime, month, sensor and present value of clean readings."""
    clean = clean_readings(readings, columns=[*REGIME, *SENSORS])
    each = F.inline(F.array(*(F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS)))
    regimes = clean.where(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull())
    return regimes.select(*REGIME, month.alias("month"), each).where(F.col("value").isNotNull())


def feature_drift_by_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per regime, month and sensor of live readings: median and 85th percentile, their shift
    against all historical readings of the regime, and the gap to the default model's threshold."""
    live = _values(read_table(spark, base_dir, "live_readings"), F.trunc(utc_date("ts"), "MM"))
    history = _values(read_table(spark, base_dir, "sensor_readings"), F.lit(None).cast("date"))
    both = live.unionByName(history).withColumn("q", F.explode(F.array(F.lit(0.5), F.lit(0.85))))
    found = exact_quantiles(both, "value", [*REGIME, "month", "sensor", "q"], "q")
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("quantile")))
    wide = found.groupBy(*REGIME, "month", "sensor").agg(F.max("n").alias("n_values"), at(0.5).alias("median"), at(0.85).alias("p85"))
    before = wide.where(F.col("month").isNull()).select(*REGIME, "sensor", F.col("median").alias("_median"), F.col("p85").alias("_p85"))
    default = read_table(spark, base_dir, "model_terms").agg(F.min("model_id").alias("model_id"))
    thresholds = (
        read_table(spark, base_dir, "model_baselines").where(F.col("kind") == "threshold").join(default, "model_id")
        .groupBy("sensor").agg(F.max("value").alias("_threshold"))
    )
    now = wide.where(F.col("month").isNotNull())
    return now.join(before, [*REGIME, "sensor"], "left").join(thresholds, "sensor", "left").select(
        *REGIME, "month", "sensor", "n_values", "median", "p85", (F.col("median") - F.col("_median")).alias("median_shift"),
        (F.col("p85") - F.col("_p85")).alias("p85_shift"), (F.col("p85") - F.col("_threshold")).alias("threshold_gap"),
    )


_NAMES = ", ".join(f"'{s}'" for s in SENSORS)
_EACH = f"preset_1, preset_2, unnest([{_NAMES}]) AS sensor, unnest([{', '.join(SENSORS)}]) AS v"

FEATURE_DRIFT_BY_REGIME_SQL = f"""
WITH {clean_cte('live_readings', 'live', False)}, {clean_cte('sensor_readings', 'hist', True)},
l AS (SELECT {_EACH}, CAST(date_trunc('month', ts) AS DATE) AS month FROM live),
h AS (SELECT {_EACH} FROM hist),
a AS (SELECT preset_1, preset_2, month, sensor, count(v) AS n_values, median(v) AS median, quantile_cont(v, 0.85) AS p85
      FROM l WHERE v IS NOT NULL AND preset_1 IS NOT NULL AND preset_2 IS NOT NULL GROUP BY ALL),
b AS (SELECT preset_1, preset_2, sensor, median(v) AS m, quantile_cont(v, 0.85) AS p FROM h WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT sensor, max(value) AS value FROM model_baselines
      WHERE kind = 'threshold' AND model_id = (SELECT min(model_id) FROM model_terms) GROUP BY sensor)
SELECT a.*, a.median - b.m AS median_shift, a.p85 - b.p AS p85_shift, a.p85 - t.value AS threshold_gap
FROM a LEFT JOIN b USING (preset_1, preset_2, sensor) LEFT JOIN t USING (sensor)
"""
