"""Shared SQL fragments for the reference queries that check the jobs in
tests. They run unchanged in DuckDB over views named after the input tables."""

SENSOR_LIST = ("temperature_c", "pressure_bar", "vibration_x", "vibration_y", "vibration_z", "flow_m3h")

NAN_TO_NULL = ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SENSOR_LIST)

TOTAL = " + ".join(f"coalesce({s}, 0)" for s in SENSOR_LIST)

PRESENT = " + ".join(f"CAST({s} IS NOT NULL AS INTEGER)" for s in SENSOR_LIST)

# Clean readings: rows with a time, the latest version per (asset_id, ts),
# NaN sensors as NULL, plus the row total.
CLEAN_READINGS = f"""
clean AS (
  SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, preset_1, preset_2,
         {NAN_TO_NULL}, fail, operator_note
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, ts
                                     ORDER BY loaded_at DESC, reading_id DESC) AS rn
        FROM sensor_readings WHERE ts IS NOT NULL) AS r
  WHERE rn = 1),
clean_total AS (SELECT *, {TOTAL} AS total, {PRESENT} AS n_present FROM clean)"""


def clean_cte(table: str, name: str, fail: bool) -> str:
    """CTE ``name`` (clean rows of ``table``) and ``{name}_total`` (with total)."""
    tail = ", fail, operator_note" if fail else ", operator_note"
    return f"""
{name} AS (
  SELECT reading_id, asset_id, file_id, row_num, ts, loaded_at, preset_1, preset_2,
         {NAN_TO_NULL}{tail}
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, ts
                                     ORDER BY loaded_at DESC, reading_id DESC) AS rn
        FROM {table} WHERE ts IS NOT NULL) AS r
  WHERE rn = 1),
{name}_total AS (SELECT *, {TOTAL} AS total, {PRESENT} AS n_present FROM {name})"""


def features_ctes(src: str, label: bool, stats: str) -> str:
    """CTEs ending in ``feat``: features of ``{src}_total`` rows. ``stats`` is a
    CTE with one row holding ``gm`` and ``q_<sensor>``; ``medians`` a CTE with
    preset_1, preset_2, pm. Rolling gaps are not filled here."""
    lab = (", CASE WHEN fail THEN 1 ELSE lead(CAST(fail AS INTEGER)) OVER "
           "(PARTITION BY asset_id ORDER BY ts) END AS label") if label else ""
    sensors = ", ".join(SENSOR_LIST)
    n_high = " + ".join(f"CAST(coalesce(r.{s} >= g.q_{s}, false) AS INTEGER)" for s in SENSOR_LIST)
    return f"""
fd AS (SELECT *, total - lag(total) OVER (PARTITION BY asset_id ORDER BY ts) AS delta{lab}
       FROM {src}_total),
fr AS (SELECT *,
  CASE WHEN count(delta) OVER w4 >= 2 THEN sum(delta) OVER w4 END AS delta_sum4,
  CASE WHEN count(total) OVER w4 >= 2 THEN avg(total) OVER w4 END AS mean4,
  CASE WHEN count(total) OVER w3 >= 2 THEN stddev_samp(total) OVER w3 END AS std3
  FROM fd
  WINDOW w4 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
fu AS (SELECT asset_id, ts, unnest([{sensors}]) AS v FROM {src}),
fs AS (SELECT asset_id, ts, max(v) AS peak, stddev_pop(v) AS spread FROM fu GROUP BY asset_id, ts),
feat AS (
  SELECT r.*, g.gm AS global_median, r.total - g.gm AS dev_global,
         m.pm AS group_median, r.total - m.pm AS dev_group, s.peak, s.spread, {n_high} AS n_high
  FROM fr r CROSS JOIN {stats} g
  JOIN fs s ON r.asset_id = s.asset_id AND r.ts = s.ts
  LEFT JOIN medians m ON r.preset_1 = m.preset_1 AND r.preset_2 = m.preset_2)"""


def fitted_stats_ctes(src: str) -> str:
    """``stats`` and ``medians`` fitted on ``{src}_total``."""
    qs = ", ".join(f"quantile_cont({s}, 0.85) AS q_{s}" for s in SENSOR_LIST)
    return f"""
stats AS (SELECT median(total) AS gm, {qs} FROM {src}_total),
medians AS (SELECT preset_1, preset_2, median(total) AS pm FROM {src}_total
            WHERE preset_1 IS NOT NULL AND preset_2 IS NOT NULL GROUP BY preset_1, preset_2)"""


def saved_stats_ctes(model: str) -> str:
    """``stats`` and ``medians`` read from model_baselines of the model whose
    id is in CTE ``model`` (column m)."""
    qs = ", ".join(
        f"max(value) FILTER (WHERE kind = 'threshold' AND sensor = '{s}') AS q_{s}" for s in SENSOR_LIST
    )
    return f"""
mb AS (SELECT * FROM model_baselines WHERE model_id = (SELECT m FROM {model})),
stats AS (SELECT max(value) FILTER (WHERE kind = 'global_median') AS gm, {qs} FROM mb),
medians AS (SELECT preset_1, preset_2, any_value(value) AS pm FROM mb WHERE kind = 'group_median'
            GROUP BY preset_1, preset_2)"""


FEATURE_NAMES = ("total", "mean4", "n_high", "peak", "std3", "dev_group", "dev_global")


def score_sql(rows: str, terms: str) -> str:
    """SELECT list pieces: z and score of ``rows`` (filled features) joined to
    ``terms`` (one row per model with b, c_<f>, m_<f>, s_<f>)."""
    z = " + ".join(f"{terms}.c_{f} * ({rows}.{f} - {terms}.m_{f}) / {terms}.s_{f}" for f in FEATURE_NAMES)
    return f"1 / (1 + exp(-({terms}.b + {z})))"


TERMS_WIDE = "terms_wide AS (SELECT model_id, " + ", ".join(
    ["max(coefficient) FILTER (WHERE term = 'intercept') AS b"]
    + [
        f"max(coefficient) FILTER (WHERE term = '{f}') AS c_{f}, "
        f"max(center) FILTER (WHERE term = '{f}') AS m_{f}, "
        f"max(scale) FILTER (WHERE term = '{f}') AS s_{f}"
        for f in FEATURE_NAMES
    ]
) + " FROM model_terms GROUP BY model_id)"

FILLED = ("filled AS (SELECT * REPLACE (coalesce(mean4, -1) AS mean4, coalesce(std3, -1) AS std3) "
          "FROM feat)")

HASH_ORDER = "md5('42:' || CAST(reading_id AS VARCHAR)), reading_id"
