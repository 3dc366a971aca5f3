"""Per-reading jobs: recoding, row-wise sensor statistics, the look-ahead
label, rolling features of the sensor total, medians, thresholds and flags.

Every job reads ``sensor_readings`` from ``base_dir``. "Clean readings" are
the rows with a time, one per (asset_id, ts) -- the latest ``loaded_at``,
then the largest ``reading_id`` -- with NaN sensors as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import FEATURES, SENSORS
from faultline.functions import rowwise as R
from faultline.functions.select import select_by_name, select_by_type
from faultline.operators.cleaning import clean_readings, normalise_sensors
from faultline.operators.features import (
    failure_features as build_features,
)
from faultline.operators.features import (
    FEATURE_INPUTS,
    PRESETS,
    fit_baselines,
    model_rows,
    with_sensor_stats,
    with_series_features,
)
from faultline.operators.quantiles import approx_quantiles, exact_quantiles
from faultline.operators.series import with_neighbours
from faultline.plans.sql import CLEAN_READINGS, NAN_TO_NULL, PRESENT, TOTAL
from faultline.sources.storage import new_work_dir
from faultline.sources.tables import read_table

SERIES = ("asset_id",)
APPROX_ACCURACY = 10_000  # rank error at most 0.01% of n


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def clean(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return clean_readings(readings(spark, base_dir), columns=columns)


def _with_totals(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Clean readings with their row-wise sensor statistics; of the other columns only ``columns`` are read."""
    return with_sensor_stats(clean(spark, base_dir, (*SENSORS, *columns)))


def _distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw readings with NaN as NULL; rows sharing a reading_id are copies."""
    return normalise_sensors(readings(spark, base_dir))


# ---------------------------------------------------------------- recoding

def recode_fail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failure flag of every distinct reading as 0/1, NULL kept."""
    return _distinct_readings(spark, base_dir).select(
        "reading_id", R.recode_flag("fail").alias("fail_int")
    ).distinct()


RECODE_FAIL_SQL = """
SELECT DISTINCT reading_id, CAST(fail AS INTEGER) AS fail_int FROM sensor_readings
"""


def select_sensor_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row projected onto its floating-point columns."""
    return select_by_type(readings(spark, base_dir))


SELECT_SENSOR_COLUMNS_SQL = """
SELECT temperature_c, pressure_bar, vibration_x, vibration_y, vibration_z, flow_m3h
FROM sensor_readings
"""


# ---------------------------------------------------------------- row-wise

def row_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of the present sensors of each distinct reading."""
    return _distinct_readings(spark, base_dir).select(
        "reading_id",
        R.row_total(SENSORS).alias("total"),
        R.row_present(SENSORS).alias("n_present"),
    ).distinct()


ROW_TOTAL_SQL = f"""
SELECT DISTINCT reading_id, {TOTAL} AS total, {PRESENT} AS n_present
FROM (SELECT reading_id, {NAN_TO_NULL} FROM sensor_readings) AS r
"""


def row_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest present sensor of each distinct reading."""
    return _distinct_readings(spark, base_dir).select(
        "reading_id", R.row_peak(SENSORS).alias("peak")
    ).distinct()


ROW_PEAK_SQL = f"""
SELECT DISTINCT reading_id, max(v) AS peak
FROM (SELECT reading_id, unnest([{", ".join(SENSORS)}]) AS v
      FROM (SELECT reading_id, {NAN_TO_NULL} FROM sensor_readings) AS r) AS u
GROUP BY reading_id
"""


def row_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population deviation of the present sensors of each distinct reading."""
    return _distinct_readings(spark, base_dir).select(
        "reading_id", R.row_spread(SENSORS).alias("spread")
    ).distinct()


ROW_SPREAD_SQL = f"""
SELECT DISTINCT reading_id, stddev_pop(v) AS spread
FROM (SELECT reading_id, unnest([{", ".join(SENSORS)}]) AS v
      FROM (SELECT reading_id, {NAN_TO_NULL} FROM sensor_readings) AS r) AS u
GROUP BY reading_id
"""


def reading_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, peak, spread and present count of every clean reading."""
    return _with_totals(spark, base_dir).select(
        "asset_id", "ts", "reading_id", "total", "peak", "spread", "n_present"
    )


READING_SENSOR_STATS_SQL = f"""
WITH {CLEAN_READINGS},
u AS (SELECT asset_id, ts, unnest([{", ".join(SENSORS)}]) AS v FROM clean),
s AS (SELECT asset_id, ts, max(v) AS peak, stddev_pop(v) AS spread FROM u GROUP BY asset_id, ts)
SELECT c.asset_id, c.ts, c.reading_id, c.total, s.peak, s.spread, c.n_present
FROM clean_total c JOIN s ON c.asset_id = s.asset_id AND c.ts = s.ts
"""


# ---------------------------------------------------------------- ordered series

def failure_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look-ahead label of each clean reading: failing now or at the asset's next reading."""
    df = clean(spark, base_dir, ["fail"]).withColumn("fail_int", R.recode_flag("fail"))
    nb = with_neighbours(df, SERIES, "ts", leads={"fail_int": 1})
    return nb.select(
        "asset_id", "ts", "reading_id", "fail_int",
        F.col("fail_int_lead1").alias("next_fail"),
        F.when(F.col("fail_int") == 1, F.lit(1)).otherwise(F.col("fail_int_lead1")).alias("label"),
    )


FAILURE_LABEL_SQL = f"""
WITH {CLEAN_READINGS},
f AS (SELECT asset_id, ts, reading_id, CAST(fail AS INTEGER) AS fail_int,
             lead(CAST(fail AS INTEGER)) OVER (PARTITION BY asset_id ORDER BY ts) AS next_fail
      FROM clean)
SELECT *, CASE WHEN fail_int = 1 THEN 1 ELSE next_fail END AS label FROM f
"""


def next_fail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset's next failure indicator, one reading ahead."""
    return failure_label(spark, base_dir).select("asset_id", "ts", "reading_id", "next_fail")


NEXT_FAIL_SQL = f"SELECT asset_id, ts, reading_id, next_fail FROM ({FAILURE_LABEL_SQL}) AS l"


def first_difference_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the sensor total from the asset's previous reading."""
    df = _with_totals(spark, base_dir)
    nb = with_neighbours(df, SERIES, "ts", lags={"total": 1})
    return nb.select(
        "asset_id", "ts", "reading_id", "total",
        (F.col("total") - F.col("total_lag1")).alias("delta"),
    )


FIRST_DIFFERENCE_TOTAL_SQL = f"""
WITH {CLEAN_READINGS}
SELECT asset_id, ts, reading_id, total,
       total - lag(total) OVER (PARTITION BY asset_id ORDER BY ts) AS delta
FROM clean_total
"""


def _rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_series_features(_with_totals(spark, base_dir), SERIES, "ts", with_label=False)


def rolling_delta_sum4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the last four changes of the sensor total (at least two present)."""
    return _rolling(spark, base_dir).select("asset_id", "ts", "reading_id", "delta_sum4")


ROLLING_SQL = f"""
WITH {CLEAN_READINGS},
d AS (SELECT *, total - lag(total) OVER (PARTITION BY asset_id ORDER BY ts) AS delta FROM clean_total)
SELECT asset_id, ts, reading_id,
  CASE WHEN count(delta) OVER w4 >= 2 THEN sum(delta) OVER w4 END AS delta_sum4,
  CASE WHEN count(total) OVER w4 >= 2 THEN avg(total) OVER w4 END AS mean4,
  CASE WHEN count(total) OVER w3 >= 2 THEN stddev_samp(total) OVER w3 END AS std3
FROM d
WINDOW w4 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
       w3 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
ROLLING_DELTA_SUM4_SQL = f"SELECT asset_id, ts, reading_id, delta_sum4 FROM ({ROLLING_SQL}) AS r"


def rolling_mean4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving average of the sensor total over the asset's last four readings."""
    return _rolling(spark, base_dir).select("asset_id", "ts", "reading_id", "mean4")


ROLLING_MEAN4_SQL = f"SELECT asset_id, ts, reading_id, mean4 FROM ({ROLLING_SQL}) AS r"


def rolling_std3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of the sensor total over the asset's last three readings."""
    return _rolling(spark, base_dir).select("asset_id", "ts", "reading_id", "std3")


ROLLING_STD3_SQL = f"SELECT asset_id, ts, reading_id, std3 FROM ({ROLLING_SQL}) AS r"


# ---------------------------------------------------------------- medians and thresholds

def _single_median(spark: SparkSession, totals: DataFrame) -> DataFrame:
    q = exact_quantiles(totals, "total", [], 0.5).collect()
    row = (q[0]["n"], q[0]["quantile"]) if q else (0, None)
    return spark.createDataFrame(
        [row], T.StructType([T.StructField("n", T.LongType()), T.StructField("median_total", T.DoubleType())])
    )


def global_total_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the sensor total over all clean readings."""
    return _single_median(spark, _with_totals(spark, base_dir))


GLOBAL_TOTAL_MEDIAN_SQL = f"""
WITH {CLEAN_READINGS}
SELECT count(*) AS n, median(total) AS median_total FROM clean_total
"""


def _preset_medians(totals: DataFrame) -> DataFrame:
    known = totals.where(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull())
    return exact_quantiles(known, "total", ["preset_1", "preset_2"], 0.5)


def preset_total_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the sensor total per operating regime (both presets set)."""
    return _preset_medians(_with_totals(spark, base_dir, *PRESETS)).select(
        "preset_1", "preset_2", "n", F.col("quantile").alias("median_total")
    )


PRESET_TOTAL_MEDIANS_SQL = f"""
WITH {CLEAN_READINGS}
SELECT preset_1, preset_2, count(*) AS n, median(total) AS median_total
FROM clean_total WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL
GROUP BY preset_1, preset_2
"""


def _sensor_long(df: DataFrame) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS]))
    )


def _sensor_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(SENSORS)], "sensor string, _i int")


def sensor_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 85th percentile of each sensor over all clean readings."""
    q = exact_quantiles(_sensor_long(clean(spark, base_dir, SENSORS)), "value", ["sensor"], 0.85)
    names = _sensor_names(spark)
    return (
        names.join(F.broadcast(q), "sensor", "left")
        .orderBy("_i")
        .select("sensor", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_values"),
                F.col("quantile").alias("threshold"))
    )


SENSOR_THRESHOLDS_SQL = f"""
WITH {CLEAN_READINGS},
u AS (SELECT unnest(['{"', '".join(SENSORS)}']) AS sensor, unnest([{", ".join(SENSORS)}]) AS v FROM clean)
SELECT sensor, count(v) AS n_values, quantile_cont(v, 0.85) AS threshold FROM u GROUP BY sensor
"""


def _flags(spark: SparkSession, base_dir: str) -> DataFrame:
    c = clean(spark, base_dir, SENSORS).checkpoint()  # read for the thresholds, then for the flags
    q = {r["sensor"]: r["quantile"] for r in exact_quantiles(_sensor_long(c), "value", ["sensor"], 0.85).collect()}
    flags = {
        f"high_{s}": (F.coalesce(F.col(s) >= F.lit(q[s]), F.lit(False)) if s in q else F.lit(False))
        for s in SENSORS
    }
    return c.withColumns(flags)


def sensor_quantile_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flag per sensor: the value reaches that sensor's 85th percentile."""
    return _flags(spark, base_dir).select("asset_id", "ts", "reading_id", *[f"high_{s}" for s in SENSORS])


SENSOR_QUANTILE_FLAGS_SQL = f"""
WITH {CLEAN_READINGS},
q AS (SELECT {", ".join(f"quantile_cont({s}, 0.85) AS q_{s}" for s in SENSORS)} FROM clean)
SELECT asset_id, ts, reading_id,
  {", ".join(f"coalesce({s} >= q_{s}, false) AS high_{s}" for s in SENSORS)}
FROM clean CROSS JOIN q
"""


def high_sensor_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sensors of each clean reading reach their 85th percentile."""
    return _flags(spark, base_dir).select(
        "asset_id", "ts", "reading_id", R.row_count_true([f"high_{s}" for s in SENSORS]).alias("n_high")
    )


HIGH_SENSOR_COUNT_SQL = f"""
SELECT asset_id, ts, reading_id,
  {" + ".join(f"CAST(high_{s} AS INTEGER)" for s in SENSORS)} AS n_high
FROM ({SENSOR_QUANTILE_FLAGS_SQL}) AS f
"""


def select_flag_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flag columns of the flagged readings, chosen by the name pattern ``high_``."""
    return select_by_name(sensor_quantile_flags(spark, base_dir), "high_", keep=("asset_id", "ts"))


SELECT_FLAG_COLUMNS_SQL = f"""
SELECT asset_id, ts, {", ".join(f"high_{s}" for s in SENSORS)} FROM ({SENSOR_QUANTILE_FLAGS_SQL}) AS f
"""


def deviation_from_global_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed distance of each clean reading's total from the median total."""
    df = _with_totals(spark, base_dir).select("asset_id", "ts", "reading_id", "total").checkpoint()
    q = exact_quantiles(df, "total", [], 0.5).collect()
    gm = F.lit(q[0]["quantile"] if q else None).cast("double")
    return df.select(
        "asset_id", "ts", "reading_id", "total", gm.alias("global_median"),
        (F.col("total") - gm).alias("dev_global"),
    )


DEVIATION_FROM_GLOBAL_MEDIAN_SQL = f"""
WITH {CLEAN_READINGS}, g AS (SELECT median(total) AS gm FROM clean_total)
SELECT asset_id, ts, reading_id, total, gm AS global_median, total - gm AS dev_global
FROM clean_total CROSS JOIN g
"""


def deviation_from_preset_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed distance of each clean reading's total from its regime's median."""
    df = _with_totals(spark, base_dir, *PRESETS).select("asset_id", "ts", "reading_id", *PRESETS, "total").checkpoint()
    med = _preset_medians(df).select(
        "preset_1", "preset_2", F.col("quantile").alias("group_median")
    )
    joined = df.join(
        med,
        (df["preset_1"] == med["preset_1"]) & (df["preset_2"] == med["preset_2"]),
        "left",
    ).drop(med["preset_1"]).drop(med["preset_2"])
    return joined.select(
        "asset_id", "ts", "reading_id", "preset_1", "preset_2", "total", "group_median",
        (F.col("total") - F.col("group_median")).alias("dev_group"),
    )


DEVIATION_FROM_PRESET_MEDIAN_SQL = f"""
WITH {CLEAN_READINGS},
m AS (SELECT preset_1, preset_2, median(total) AS gm FROM clean_total
      WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL GROUP BY preset_1, preset_2)
SELECT c.asset_id, c.ts, c.reading_id, c.preset_1, c.preset_2, c.total,
       m.gm AS group_median, c.total - m.gm AS dev_group
FROM clean_total c LEFT JOIN m ON c.preset_1 = m.preset_1 AND c.preset_2 = m.preset_2
"""


def fit_feature_baselines(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Statistics a model carries: global median, regime medians, sensor thresholds,
    saved as ``statistics/`` in the model's folder."""
    path = f"{model_dir or new_work_dir(spark, 'model')}/statistics"
    fit_baselines(with_sensor_stats(clean(spark, base_dir, FEATURE_INPUTS))).table().coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


FIT_FEATURE_BASELINES_SQL = f"""
WITH {CLEAN_READINGS},
u AS (SELECT unnest(['{"', '".join(SENSORS)}']) AS sensor, unnest([{", ".join(SENSORS)}]) AS v FROM clean)
SELECT 'global_median' AS kind, NULL::INTEGER AS preset_1, NULL::INTEGER AS preset_2,
       NULL::VARCHAR AS sensor, median(total) AS value FROM clean_total
UNION ALL
SELECT 'group_median', preset_1, preset_2, NULL, median(total) FROM clean_total
WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL GROUP BY preset_1, preset_2
UNION ALL
SELECT 'threshold', NULL, NULL, sensor, quantile_cont(v, 0.85) FROM u
GROUP BY sensor HAVING count(v) > 0
"""


# ---------------------------------------------------------------- all features

FEATURE_COLUMNS = (
    "asset_id", "ts", "reading_id", "preset_1", "preset_2", "label", "total", "delta",
    "delta_sum4", "mean4", "std3", "global_median", "dev_global", "group_median", "dev_group",
    "peak", "spread", "n_high",
)


def failure_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The look-ahead label and every feature of each clean historical reading."""
    rows, _ = build_features(clean(spark, base_dir, FEATURE_INPUTS))
    return rows.select(*FEATURE_COLUMNS)


FAILURE_FEATURES_SQL = f"""
WITH {CLEAN_READINGS},
d AS (SELECT *, total - lag(total) OVER (PARTITION BY asset_id ORDER BY ts) AS delta,
             CASE WHEN fail THEN 1
                  ELSE lead(CAST(fail AS INTEGER)) OVER (PARTITION BY asset_id ORDER BY ts) END AS label
      FROM clean_total),
r AS (SELECT *,
  CASE WHEN count(delta) OVER w4 >= 2 THEN sum(delta) OVER w4 END AS delta_sum4,
  CASE WHEN count(total) OVER w4 >= 2 THEN avg(total) OVER w4 END AS mean4,
  CASE WHEN count(total) OVER w3 >= 2 THEN stddev_samp(total) OVER w3 END AS std3
  FROM d
  WINDOW w4 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
g AS (SELECT median(total) AS gm,
             {", ".join(f"quantile_cont({s}, 0.85) AS q_{s}" for s in SENSORS)} FROM clean_total),
m AS (SELECT preset_1, preset_2, median(total) AS pm FROM clean_total
      WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL GROUP BY preset_1, preset_2),
u AS (SELECT asset_id, ts, unnest([{", ".join(SENSORS)}]) AS v FROM clean),
s AS (SELECT asset_id, ts, max(v) AS peak, stddev_pop(v) AS spread FROM u GROUP BY asset_id, ts)
SELECT r.asset_id, r.ts, r.reading_id, r.preset_1, r.preset_2, r.label, r.total, r.delta,
       r.delta_sum4, r.mean4, r.std3, g.gm AS global_median, r.total - g.gm AS dev_global,
       m.pm AS group_median, r.total - m.pm AS dev_group, s.peak, s.spread,
       {" + ".join(f"CAST(coalesce(r.{s} >= g.q_{s}, false) AS INTEGER)" for s in SENSORS)} AS n_high
FROM r CROSS JOIN g
JOIN s ON r.asset_id = s.asset_id AND r.ts = s.ts
LEFT JOIN m ON r.preset_1 = m.preset_1 AND r.preset_2 = m.preset_2
"""

MODEL_INPUT_MATRIX_SQL = f"""
SELECT reading_id, total, coalesce(mean4, -1) AS mean4, CAST(n_high AS DOUBLE) AS n_high, peak,
       coalesce(std3, -1) AS std3, dev_group, dev_global, label
FROM ({FAILURE_FEATURES_SQL}) AS f
WHERE label IS NOT NULL AND dev_group IS NOT NULL AND peak IS NOT NULL
"""


def model_input_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven model features in order plus the label, rolling gaps filled with -1."""
    rows, _ = build_features(clean(spark, base_dir, FEATURE_INPUTS))
    return model_rows(rows).select("reading_id", *FEATURES, "label")


# ---------------------------------------------------------------- approximate

def approx_global_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median total in one combinable pass, with an exact count."""
    df = _with_totals(spark, base_dir)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", F.lit(0.5), APPROX_ACCURACY).alias("median_total"),
    )


def approx_preset_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median total per regime (both presets set), exact counts."""
    df = _with_totals(spark, base_dir, *PRESETS).where(
        F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull()
    )
    return approx_quantiles(df, "total", ["preset_1", "preset_2"], 0.5, APPROX_ACCURACY).withColumnRenamed(
        "quantile", "median_total"
    )


def approx_sensor_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 85th percentile of each sensor, exact non-NULL counts."""
    long = _sensor_long(clean(spark, base_dir, SENSORS))
    agg = long.groupBy("sensor").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", F.lit(0.85), APPROX_ACCURACY).alias("threshold"),
    )
    return (
        _sensor_names(spark).join(F.broadcast(agg), "sensor", "left").orderBy("_i")
        .select("sensor", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), "threshold")
    )
