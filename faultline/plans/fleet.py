"""Fleet reports: failure episodes, failure shares by site and equipment
type, operating-regime profiles, raw sensor quality and per-asset summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import SENSORS
from faultline.functions.rowwise import clean_label
from faultline.operators.cleaning import clean_readings
from faultline.operators.features import with_sensor_stats
from faultline.operators.quantiles import exact_quantiles
from faultline.operators.series import with_neighbours
from faultline.plans.sql import CLEAN_READINGS
from faultline.sources.tables import read_table

# The asset master is broadcast to the readings up to this many rows.
BROADCAST_ASSETS_LIMIT = 5_000_000


def _clean(spark, base_dir, columns=None) -> DataFrame:
    return clean_readings(read_table(spark, base_dir, "sensor_readings"), columns=columns)


def _assets(spark, base_dir) -> DataFrame:
    a = read_table(spark, base_dir, "assets")
    return F.broadcast(a) if a.count() <= BROADCAST_ASSETS_LIMIT else a


def failure_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive failing readings per asset.

    Within a run, position in the series and the running count of failing
    readings rise together, so their difference labels the run."""
    df = _clean(spark, base_dir, ["fail"]).withColumn("_f", F.coalesce(F.col("fail").cast("int"), F.lit(0)))
    nb = with_neighbours(df, ["asset_id"], "ts", running=["_f"])
    runs = nb.where(F.col("fail")).withColumn("_run", F.col("_pos") - F.col("_f_run"))
    return runs.groupBy("asset_id", "_run").agg(
        F.min("ts").alias("episode_start"),
        F.max("ts").alias("episode_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min_by("reading_id", "ts").alias("first_reading_id"),
    ).drop("_run")


FAILURE_EPISODES_SQL = f"""
WITH {CLEAN_READINGS},
o AS (SELECT asset_id, ts, reading_id, fail,
             row_number() OVER (PARTITION BY asset_id ORDER BY ts)
             - sum(CASE WHEN fail THEN 1 ELSE 0 END) OVER (PARTITION BY asset_id ORDER BY ts
                                                            ROWS UNBOUNDED PRECEDING) AS grp
      FROM clean)
SELECT asset_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_readings,
       arg_min(reading_id, ts) AS first_reading_id
FROM o WHERE fail GROUP BY asset_id, grp
"""


def failure_share_by_site_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing share of clean readings per normalised site and equipment type."""
    r = _clean(spark, base_dir, ["fail"]).select("asset_id", "fail")
    a = _assets(spark, base_dir).select(
        "asset_id", clean_label("site").alias("site"), clean_label("equipment_type").alias("equipment_type")
    )
    j = r.join(a, "asset_id", "left")
    return j.groupBy("site", "equipment_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("fail").alias("n_known"),
        F.count_if(F.col("fail")).alias("n_fail"),
    ).withColumn("fail_share", F.try_divide(F.col("n_fail").cast("double"), F.col("n_known")))


_NORM = "lower(regexp_replace({c}, '^[\\s\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]+|[\\s\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]+$', '', 'g'))"

FAILURE_SHARE_BY_SITE_TYPE_SQL = f"""
WITH {CLEAN_READINGS},
a AS (SELECT asset_id, {_NORM.format(c="site")} AS site, {_NORM.format(c="equipment_type")} AS equipment_type FROM assets)
SELECT a.site, a.equipment_type, count(*) AS n_readings, count(c.fail) AS n_known,
       count(*) FILTER (WHERE c.fail) AS n_fail,
       CASE WHEN count(c.fail) > 0 THEN (count(*) FILTER (WHERE c.fail)) / count(c.fail) END AS fail_share
FROM clean c LEFT JOIN a ON c.asset_id = a.asset_id
GROUP BY a.site, a.equipment_type
"""


def preset_regime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per preset pair (NULL presets form their own groups): readings,
    failures, failure share, mean and exact median total."""
    df = with_sensor_stats(_clean(spark, base_dir, ["preset_1", "preset_2", "fail", *SENSORS]))
    keys = ["preset_1", "preset_2"]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("fail")).alias("n_fail"),
        F.count("fail").alias("_known"),
        F.avg("total").alias("mean_total"),
    )
    med = exact_quantiles(df, "total", keys, 0.5).select(*keys, F.col("quantile").alias("median_total"))
    cond = agg["preset_1"].eqNullSafe(med["preset_1"]) & agg["preset_2"].eqNullSafe(med["preset_2"])
    out = agg.join(med, cond, "left").drop(med["preset_1"]).drop(med["preset_2"])
    return out.select(
        *keys, "n_readings", "n_fail",
        F.try_divide(F.col("n_fail").cast("double"), F.col("_known")).alias("fail_share"),
        "mean_total", "median_total",
    )


PRESET_REGIME_SUMMARY_SQL = f"""
WITH {CLEAN_READINGS}
SELECT preset_1, preset_2, count(*) AS n_readings, count(*) FILTER (WHERE fail) AS n_fail,
       CASE WHEN count(fail) > 0 THEN (count(*) FILTER (WHERE fail)) / count(fail) END AS fail_share,
       avg(total) AS mean_total, median(total) AS median_total
FROM clean_total GROUP BY preset_1, preset_2
"""


def sensor_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw data quality per asset and sensor: NULL, NaN and present counts and
    the present value range, over every received row."""
    raw = read_table(spark, base_dir, "sensor_readings")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for s in SENSORS:
        v = F.col(s)
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{s}__null"),
            F.count_if(F.isnan(v)).alias(f"{s}__nan"),
            F.min(F.when(ok, v)).alias(f"{s}__min"),
            F.max(F.when(ok, v)).alias(f"{s}__max"),
        ]
    wide = raw.groupBy("asset_id").agg(*aggs)
    items = [
        F.struct(
            F.lit(s).alias("sensor"), F.col(f"{s}__null").alias("n_null"), F.col(f"{s}__nan").alias("n_nan"),
            F.col(f"{s}__min").alias("min_value"), F.col(f"{s}__max").alias("max_value"),
        )
        for s in SENSORS
    ]
    long = wide.select("asset_id", "n_rows", F.inline(F.array(*items)))
    return long.select(
        "asset_id", "sensor", "n_rows", "n_null", "n_nan",
        (F.col("n_rows") - F.col("n_null") - F.col("n_nan")).alias("n_value"), "min_value", "max_value",
    )


SENSOR_QUALITY_PROFILE_SQL = f"""
WITH u AS (SELECT asset_id, unnest(['{"', '".join(SENSORS)}']) AS sensor, unnest([{", ".join(SENSORS)}]) AS v
           FROM sensor_readings)
SELECT asset_id, sensor, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT (isfinite(v) OR isinf(v))) AS n_nan,
       count(*) FILTER (WHERE isfinite(v) OR isinf(v)) AS n_value,
       min(v) FILTER (WHERE isfinite(v) OR isinf(v)) AS min_value,
       max(v) FILTER (WHERE isfinite(v) OR isinf(v)) AS max_value
FROM u GROUP BY asset_id, sensor
"""


def asset_reading_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per asset known to the master or sending clean readings."""
    per = _clean(spark, base_dir, ["fail"]).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("fail")).alias("_f"),
    )
    a = read_table(spark, base_dir, "assets").select(
        "asset_id", clean_label("asset_tag").alias("asset_tag"), F.lit(True).alias("_in")
    )
    j = a.join(per, "asset_id", "full")
    return j.select(
        "asset_id", F.coalesce(F.col("_in"), F.lit(False)).alias("in_master"), "asset_tag",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_readings"), "first_ts", "last_ts",
        F.coalesce(F.col("_f"), F.lit(0)).cast("long").alias("n_fail"),
    )


ASSET_READING_SUMMARY_SQL = f"""
WITH {CLEAN_READINGS},
p AS (SELECT asset_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
             count(*) FILTER (WHERE fail) AS f FROM clean GROUP BY asset_id),
a AS (SELECT asset_id, {_NORM.format(c="asset_tag")} AS asset_tag FROM assets)
SELECT coalesce(a.asset_id, p.asset_id) AS asset_id, a.asset_id IS NOT NULL AS in_master, a.asset_tag,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_readings, p.first_ts, p.last_ts,
       CAST(coalesce(p.f, 0) AS BIGINT) AS n_fail
FROM a FULL JOIN p ON a.asset_id = p.asset_id
"""


def workbook_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each uploaded workbook: rows loaded from it (history and live) against
    the declared count, empty files, and re-uploads under an existing name."""
    wb = read_table(spark, base_dir, "workbooks")
    rows = read_table(spark, base_dir, "sensor_readings").select("file_id", "reading_id").unionByName(
        read_table(spark, base_dir, "live_readings").select("file_id", "reading_id")
    )
    loaded = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("reading_id").alias("distinct_readings")
    )
    first = wb.groupBy("file_name").agg(F.min(F.struct("uploaded_at", "file_id")).alias("_first"))
    j = wb.join(loaded, "file_id", "left").join(first, "file_name", "left")
    n = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    status = (
        F.when(n == 0, F.lit("empty"))
        .when(F.col("declared_rows").isNull() | (F.col("declared_rows") != n), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    reupload = F.col("file_name").isNotNull() & (F.struct("uploaded_at", "file_id") != F.col("_first"))
    return j.select(
        "file_id", "file_name", "asset_id", "declared_rows", n.alias("loaded_rows"),
        F.coalesce(F.col("distinct_readings"), F.lit(0)).cast("long").alias("distinct_readings"),
        status.alias("status"), F.coalesce(reupload, F.lit(False)).alias("reupload"),
    )


WORKBOOK_ROW_AUDIT_SQL = """
WITH r AS (SELECT file_id, reading_id FROM sensor_readings UNION ALL SELECT file_id, reading_id FROM live_readings),
l AS (SELECT file_id, count(*) AS n, count(DISTINCT reading_id) AS d FROM r GROUP BY file_id)
SELECT w.file_id, w.file_name, w.asset_id, w.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows,
       CAST(coalesce(l.d, 0) AS BIGINT) AS distinct_readings,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'empty'
            WHEN w.declared_rows IS NULL OR w.declared_rows <> l.n THEN 'mismatch' ELSE 'ok' END AS status,
       EXISTS (SELECT 1 FROM workbooks o WHERE o.file_name = w.file_name
               AND (o.uploaded_at < w.uploaded_at OR (o.uploaded_at = w.uploaded_at AND o.file_id < w.file_id)))
         AS reupload
FROM workbooks w LEFT JOIN l ON w.file_id = l.file_id
"""
