"""The failure label and every model feature, shared by training and scoring.

Training fits the statistics (medians and thresholds) on the readings;
scoring applies statistics saved with a model. Both paths use the same
expressions, so a model always sees the features it was trained on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline import FEATURES, SENSORS
from faultline.functions import rowwise as R
from faultline.operators.quantiles import exact_quantiles
from faultline.operators.series import DEFAULT_ROWS_PER_BLOCK, with_neighbours

PRESETS = ("preset_1", "preset_2")
MEDIAN_Q = 0.5
THRESHOLD_Q = 0.85
# Group-median tables up to this many rows are broadcast to the readings.
# Columns of historical readings that the label and the features are made of.
FEATURE_INPUTS = ("asset_id", "ts", "reading_id", "preset_1", "preset_2", "fail", *SENSORS)

BROADCAST_MEDIANS_LIMIT = 1_000_000


def with_sensor_stats(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Add ``total``, ``n_present``, ``peak`` and ``spread`` over the sensors."""
    return df.withColumns(
        {
            "total": R.row_total(sensors),
            "n_present": R.row_present(sensors),
            "peak": R.row_peak(sensors),
            "spread": R.row_spread(sensors),
        }
    )


def with_series_features(
    df: DataFrame,
    series_by: Sequence[str] = ("asset_id",),
    order_by: str = "ts",
    with_label: bool = True,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the look-ahead label and the rolling features of ``total``.

    * ``fail_int``: fail as 0/1; ``next_fail``: the next reading's ``fail_int``;
      ``label``: 1 when failing now, else ``next_fail`` (NULL on a healthy last row).
    * ``delta``: total minus the previous total.
    * ``delta_sum4``: sum of the last four deltas, NULL below two present.
    * ``mean4``: mean of the last four totals, NULL below two.
    * ``std3``: sample deviation of the last three totals, NULL below two.
    """
    leads = {"fail_int": 1} if with_label else {}
    if with_label:
        df = df.withColumn("fail_int", R.recode_flag("fail"))
    nb = with_neighbours(df, series_by, order_by, lags={"total": 4}, leads=leads,
                         rows_per_block=rows_per_block, positions=False)
    t = [F.col("total")] + [F.col(f"total_lag{i}") for i in range(1, 5)]
    deltas = [t[i] - t[i + 1] for i in range(4)]
    cols = {
        "delta": deltas[0],
        "delta_sum4": R.present_sum(deltas, 2),
        "mean4": R.present_mean(t[:4], 2),
        "std3": R.present_sample_std(t[:3], 2),
    }
    if with_label:
        cols["next_fail"] = F.col("fail_int_lead1")
        cols["label"] = F.when(F.col("fail_int") == 1, F.lit(1)).otherwise(F.col("fail_int_lead1"))
    out = nb.withColumns(cols)
    return out.drop(*[f"total_lag{i}" for i in range(1, 5)], "fail_int_lead1")


@dataclass
class Baselines:
    """Statistics a model carries to build features on new data."""

    global_median: float | None
    thresholds: dict[str, float]
    group_medians: DataFrame  # preset_1, preset_2, group_median
    sensors: tuple[str, ...] = field(default=SENSORS)

    def table(self) -> DataFrame:
        """The statistics in long form: kind, preset_1, preset_2, sensor, value."""
        spark = self.group_medians.sparkSession
        head = [("global_median", None, None, None, self.global_median)] if self.global_median is not None else []
        head += [("threshold", None, None, s, v) for s, v in self.thresholds.items()]
        schema = T.StructType(
            [
                T.StructField("kind", T.StringType()),
                T.StructField("preset_1", T.IntegerType()),
                T.StructField("preset_2", T.IntegerType()),
                T.StructField("sensor", T.StringType()),
                T.StructField("value", T.DoubleType()),
            ]
        )
        groups = self.group_medians.select(
            F.lit("group_median").alias("kind"),
            F.col("preset_1").cast("int"),
            F.col("preset_2").cast("int"),
            F.lit(None).cast("string").alias("sensor"),
            F.col("group_median").alias("value"),
        )
        return spark.createDataFrame(head, schema).unionByName(groups)


def fit_baselines(df: DataFrame, sensors: Sequence[str] = SENSORS) -> Baselines:
    """Fit the global median and per-regime medians of ``total`` and the 85th
    percentile of every sensor, all exact, in one set of passes.

    ``df`` holds clean readings with ``total`` and is read several times. Rows are exploded into one long
    (kind, key, value) table so that a single exact-quantile job serves all
    statistics."""
    items = [
        F.struct(F.lit("global_median").alias("kind"), F.lit(None).cast("int").alias("p1"),
                 F.lit(None).cast("int").alias("p2"), F.lit(None).cast("string").alias("sensor"),
                 F.lit(MEDIAN_Q).alias("q"), F.col("total").alias("v")),
        F.struct(F.lit("group_median").alias("kind"), F.col("preset_1").alias("p1"),
                 F.col("preset_2").alias("p2"), F.lit(None).cast("string").alias("sensor"),
                 F.lit(MEDIAN_Q).alias("q"),
                 F.when(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull(),
                        F.col("total")).alias("v")),
    ] + [
        F.struct(F.lit("threshold").alias("kind"), F.lit(None).cast("int").alias("p1"),
                 F.lit(None).cast("int").alias("p2"), F.lit(s).alias("sensor"),
                 F.lit(THRESHOLD_Q).alias("q"), F.col(f"`{s}`").cast("double").alias("v"))
        for s in sensors
    ]
    long = df.select(F.inline(F.array(*items)))
    q = exact_quantiles(long, "v", ["kind", "p1", "p2", "sensor"], "q", persist=False).collect()
    spark = df.sparkSession
    global_median = next((r["quantile"] for r in q if r["kind"] == "global_median"), None)
    thresholds = {r["sensor"]: r["quantile"] for r in q if r["kind"] == "threshold"}
    thresholds = {s: thresholds[s] for s in sensors if s in thresholds}
    gm_schema = T.StructType(
        [
            T.StructField("preset_1", T.IntegerType()),
            T.StructField("preset_2", T.IntegerType()),
            T.StructField("group_median", T.DoubleType()),
        ]
    )
    groups = spark.createDataFrame(
        sorted(((r["p1"], r["p2"], r["quantile"]) for r in q if r["kind"] == "group_median"),
               key=lambda x: (x[0], x[1])),
        gm_schema,
    )
    return Baselines(global_median, thresholds, groups, tuple(sensors))


def baselines_from_table(table: DataFrame, model_id: int, sensors: Sequence[str] = SENSORS) -> Baselines:
    """Statistics saved for ``model_id`` in a (model_id, kind, preset_1,
    preset_2, sensor, value) table."""
    mine = table.where(F.col("model_id") == F.lit(model_id))
    scalars = mine.where(F.col("kind").isin("global_median", "threshold")).collect()
    global_median = next((r["value"] for r in scalars if r["kind"] == "global_median"), None)
    thresholds = {r["sensor"]: r["value"] for r in scalars if r["kind"] == "threshold"}
    groups = mine.where(F.col("kind") == "group_median").select(
        F.col("preset_1").cast("int"), F.col("preset_2").cast("int"),
        F.col("value").alias("group_median"),
    ).dropDuplicates(["preset_1", "preset_2"])
    return Baselines(global_median, {s: thresholds[s] for s in sensors if s in thresholds},
                     groups, tuple(sensors))


def apply_baselines(df: DataFrame, b: Baselines) -> DataFrame:
    """Add ``global_median``, ``dev_global``, ``group_median``, ``dev_group``,
    one ``high_<sensor>`` flag per sensor and their count ``n_high``.

    A reading whose presets are NULL or have no saved median keeps its row
    with NULL ``group_median``."""
    gm = F.lit(b.global_median).cast("double")
    flags = {}
    for s in b.sensors:
        th = b.thresholds.get(s)
        flags[f"high_{s}"] = (
            F.coalesce(F.col(f"`{s}`") >= F.lit(th), F.lit(False)) if th is not None else F.lit(False)
        )
    out = df.withColumns({"global_median": gm, "dev_global": F.col("total") - gm, **flags})
    out = out.withColumn("n_high", R.row_count_true(list(flags)))
    medians = b.group_medians
    if medians.count() <= BROADCAST_MEDIANS_LIMIT:
        medians = F.broadcast(medians)
    joined = out.join(
        medians,
        (out["preset_1"] == medians["preset_1"]) & (out["preset_2"] == medians["preset_2"]),
        "left",
    ).drop(medians["preset_1"]).drop(medians["preset_2"])
    return joined.withColumn("dev_group", F.col("total") - F.col("group_median"))


def failure_features(
    clean: DataFrame,
    baselines: Baselines | None = None,
    sensors: Sequence[str] = SENSORS,
    series_by: Sequence[str] = ("asset_id",),
    order_by: str = "ts",
    with_label: bool = True,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> tuple[DataFrame, Baselines]:
    """Label and all features of clean readings. Statistics are fitted on
    ``clean`` unless ``baselines`` is given. Returns the rows and the
    statistics used."""
    # Fitting and the series windows both read these rows: materialise them
    # once in the shared checkpoint folder instead of recomputing the cleaning.
    stats = with_sensor_stats(clean.checkpoint(eager=True), sensors)
    if baselines is None:
        baselines = fit_baselines(stats, sensors)
    # Compared with the statistics first, so that the sensors need not move to where their series is, unless asked for.
    rows = with_series_features(apply_baselines(stats, baselines), series_by, order_by, with_label, rows_per_block)
    return rows, baselines


def model_rows(features: DataFrame) -> DataFrame:
    """Rows the classifier can use: non-NULL label, ``dev_group`` and ``peak``;
    NULL ``mean4`` and ``std3`` filled with -1; ``n_high`` as double."""
    return (
        features.where(
            F.col("label").isNotNull() & F.col("dev_group").isNotNull() & F.col("peak").isNotNull()
        )
        .withColumns(
            {
                "mean4": F.coalesce(F.col("mean4"), F.lit(-1.0)),
                "std3": F.coalesce(F.col("std3"), F.lit(-1.0)),
                "n_high": F.col("n_high").cast("double"),
            }
        )
    )


def fill_rolling(features: DataFrame) -> DataFrame:
    """Scoring-side fill: NULL ``mean4`` and ``std3`` become -1."""
    return features.withColumns(
        {
            "mean4": F.coalesce(F.col("mean4"), F.lit(-1.0)),
            "std3": F.coalesce(F.col("std3"), F.lit(-1.0)),
        }
    )


__all__ = [
    "FEATURES",
    "Baselines",
    "apply_baselines",
    "baselines_from_table",
    "failure_features",
    "fill_rolling",
    "fit_baselines",
    "model_rows",
    "with_sensor_stats",
    "with_series_features",
]
