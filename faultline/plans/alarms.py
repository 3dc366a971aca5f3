"""What a saved model's predictions mean in practice: how early it warned of past failures, and which
features make it warn now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import FEATURES
from faultline.operators.cleaning import clean_readings
from faultline.operators.features import FEATURE_INPUTS, failure_features, fill_rolling
from faultline.operators.scoring import score_with
from faultline.operators.series import DEFAULT_ROWS_PER_BLOCK, with_neighbours
from faultline.plans.fleet import FAILURE_EPISODES_SQL
from faultline.plans.models import SCORE_FAILURES_SQL, saved_model, score_live
from faultline.plans.sql import FILLED, TERMS_WIDE, clean_cte, features_ctes, saved_stats_ctes, score_sql
from faultline.sources.tables import read_table


def warning_times(scored: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """For each failure episode, how long before it the readings were predicted to fail.

    ``scored`` has ``asset_id``, ``ts``, ``fail_int`` and ``prediction``. Consecutive failing readings are an episode,
    and the asset's readings since the episode before are its window: ``n_before`` readings. From
    ``first_predicted_ts`` on, the first of them with prediction 1, there are ``lead_readings`` left, and the last
    ``steady_readings`` all have prediction 1.

    Counting the episodes that have begun gives each window the number of its episode. All else are sums and extremes
    over positions in the series, so no task needs a whole series or window."""
    rows = scored.select("asset_id", "ts", F.coalesce("fail_int", F.lit(0)).alias("failing"), "prediction")
    rows = with_neighbours(rows, ["asset_id"], "ts", lags={"failing": 1}, rows_per_block=rows_per_block, positions=False)
    begins = (F.col("failing") == 1) & (F.coalesce("failing_lag1", F.lit(0)) == 0)
    rows = rows.withColumn("begins", begins.cast("int")).drop("failing_lag1")
    rows = with_neighbours(rows, ["asset_id"], "ts", running=["begins"], rows_per_block=rows_per_block)
    before, predicted, place = F.col("failing") == 0, F.coalesce(F.col("prediction"), F.lit(0)) == 1, F.col("_pos")
    episodes = rows.groupBy("asset_id", (F.col("begins_run") + before.cast("int")).alias("episode")).agg(
        F.min(F.when(~before, F.col("ts"))).alias("episode_start"),
        F.count_if(before).alias("n_before"),
        F.min(F.when(before & predicted, F.col("ts"))).alias("first_predicted_ts"),
        F.max(F.when(before, place)).alias("last"),
        F.min(F.when(before & predicted, place)).alias("first_predicted"),
        F.max(F.when(before & ~predicted, place)).alias("last_silent"),
    )
    return episodes.where(F.col("episode_start").isNotNull()).select(
        "asset_id", "episode_start", "n_before", "first_predicted_ts",
        F.coalesce(F.col("last") - F.col("first_predicted") + 1, F.lit(0)).cast("long").alias("lead_readings"),
        F.coalesce(F.col("last") - F.col("last_silent"), F.col("n_before")).cast("long").alias("steady_readings"),
    )


def asset_failure_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warning time that the default model would have given before each failure in history."""
    saved = saved_model(spark, base_dir)
    clean = clean_readings(read_table(spark, base_dir, "sensor_readings"), columns=FEATURE_INPUTS).drop("loaded_at")
    rows, _ = failure_features(clean, baselines=saved.baselines)
    return warning_times(score_with(fill_rolling(rows), saved.model).select("asset_id", "ts", "fail_int", "prediction"))


ASSET_FAILURE_LEAD_TIME_SQL = f"""
WITH {clean_cte('sensor_readings', 'history', True)},
chosen AS (SELECT min(model_id) AS m FROM model_terms),
{saved_stats_ctes('chosen')}, {features_ctes('history', True, 'stats')}, {FILLED}, {TERMS_WIDE},
s AS (SELECT r.asset_id, r.ts, {score_sql('r', 't')} > 0.5::DOUBLE AS predicted
      FROM filled r CROSS JOIN terms_wide t WHERE t.model_id = (SELECT m FROM chosen)),
e AS (SELECT asset_id, episode_start, lag(episode_end) OVER (PARTITION BY asset_id ORDER BY episode_start) AS previous_end
      FROM ({FAILURE_EPISODES_SQL}) AS f),
w AS (SELECT e.asset_id, e.episode_start, s.ts, coalesce(s.predicted, false) AS predicted
      FROM e LEFT JOIN s ON s.asset_id = e.asset_id AND s.ts < e.episode_start
                        AND (e.previous_end IS NULL OR s.ts > e.previous_end)),
x AS (SELECT *, min(ts) FILTER (WHERE predicted) OVER p AS first_predicted, max(ts) FILTER (WHERE NOT predicted) OVER p AS last_silent
      FROM w WINDOW p AS (PARTITION BY asset_id, episode_start))
SELECT asset_id, episode_start, count(ts) AS n_before, min(first_predicted) AS first_predicted_ts,
       count(*) FILTER (WHERE ts >= first_predicted) AS lead_readings,
       count(*) FILTER (WHERE last_silent IS NULL AND ts IS NOT NULL OR ts > last_silent) AS steady_readings
FROM x GROUP BY asset_id, episode_start
"""


def explain_live_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feature adds to the linear term of every live reading predicted to fail, largest first.

    Contributions are ranked inside each row; equal ones by feature name."""
    saved = saved_model(spark, base_dir)
    failing = score_live(spark, read_table(spark, base_dir, "live_readings"), saved).where("prediction = 1")
    terms = saved.model.terms
    value = {f: F.col(f).cast("double") for f in terms}
    parts = [
        F.struct((-F.lit(t.coefficient) * (value[f] - F.lit(t.center)) / F.lit(t.scale)).alias("less"), F.lit(f).alias("feature"), value[f].alias("value"))
        for f, t in terms.items()
    ]
    ranked = failing.select("asset_id", "ts", "reading_id", F.posexplode(F.array_sort(F.array(*parts))).alias("place", "part"))
    return ranked.select(
        "asset_id", "ts", "reading_id", "part.feature", "part.value", (-F.col("part.less")).alias("contribution"), (F.col("place") + 1).alias("rank")
    )


_PARTS = " UNION ALL ".join(
    f"SELECT asset_id, ts, reading_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM failing" for f in FEATURES
)

EXPLAIN_LIVE_FAILURES_SQL = f"""
WITH failing AS (SELECT * FROM ({SCORE_FAILURES_SQL}) AS s WHERE prediction = 1),
parts AS (SELECT p.*, coefficient * (value - center) / scale AS contribution FROM ({_PARTS}) AS p
          JOIN model_terms t ON t.term = p.feature AND t.model_id = (SELECT min(model_id) FROM model_terms))
SELECT *, CAST(row_number() OVER (PARTITION BY asset_id, ts ORDER BY contribution DESC, feature) AS INTEGER) AS rank FROM parts
"""
