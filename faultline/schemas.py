"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

_READING_HEAD = [
    T.StructField("reading_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("preset_1", T.IntegerType()),
    T.StructField("preset_2", T.IntegerType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("pressure_bar", T.DoubleType()),
    T.StructField("vibration_x", T.DoubleType()),
    T.StructField("vibration_y", T.DoubleType()),
    T.StructField("vibration_z", T.DoubleType()),
    T.StructField("flow_m3h", T.DoubleType()),
]

SENSOR_READINGS = T.StructType(
    _READING_HEAD
    + [
        T.StructField("fail", T.BooleanType()),
        T.StructField("operator_note", T.StringType()),
    ]
)

LIVE_READINGS = T.StructType(_READING_HEAD + [T.StructField("operator_note", T.StringType())])

WORKBOOKS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("asset_tag", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("equipment_type", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
        T.StructField("rated_power_kw", T.DoubleType()),
    ]
)

HOLDOUT_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

MODEL_BASELINES = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("preset_1", T.IntegerType()),
        T.StructField("preset_2", T.IntegerType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "live_readings": LIVE_READINGS,
    "workbooks": WORKBOOKS,
    "assets": ASSETS,
    "holdout_scores": HOLDOUT_SCORES,
    "model_terms": MODEL_TERMS,
    "model_baselines": MODEL_BASELINES,
}
