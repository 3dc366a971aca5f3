"""Exact and approximate quantiles per group, linearly interpolated.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, which does not survive a group holding a large part of a
100 TB table. ``exact_quantiles`` instead narrows in on the target ranks:

1. per group, ``count`` and two ``percentile_approx`` values that bracket the
   target ranks (map-side combinable sketches);
2. per group, how many values fall below the bracket and inside it;
3. once every bracket holds at most about ``max_bracket_rows`` different values,
   equal values are counted and the counts added up in order, which gives the two
   neighbours of position ``q * (n - 1)`` to interpolate. Otherwise the bracket
   is narrowed again (step 1 on the bracket rows only). However often a value
   occurs, it is one row to the task that ranks it.

The input is persisted for the few passes, unless told otherwise, and released before returning. The
result is small (one row per group) and is returned as a new DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_BRACKET_ROWS = 2_000_000
BROADCAST_GROUP_LIMIT = 200_000


def _join_groups(df: DataFrame, groups: DataFrame, by: Sequence[str], n_groups: int) -> DataFrame:
    right = F.broadcast(groups) if n_groups <= BROADCAST_GROUP_LIMIT else groups
    cond = None
    for c in by:
        e = df[c].eqNullSafe(groups[c])
        cond = e if cond is None else cond & e
    if cond is None:
        return df.crossJoin(right)
    return df.join(right, cond, "inner").drop(*[groups[c] for c in by])


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    q: float | str,
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = DEFAULT_MAX_BRACKET_ROWS,
    persist: bool = True,
) -> DataFrame:
    """One row per group of ``by`` with ``n`` (non-NULL values) and ``quantile``.

    ``q`` is a constant, or the name of a column that is constant within each
    group (e.g. 0.5 for medians and 0.85 for thresholds in one long table).
    The quantile interpolates linearly at position ``q * (n - 1)`` of the
    ascending values, like pandas and NumPy; NULL values are skipped.

    Without ``persist``, each pass reads ``df`` again, which takes no storage and suits
    rows that are quickly made from a stored table.
    """
    by = list(by)
    spark = df.sparkSession
    qcol = F.lit(float(q)) if not isinstance(q, str) else F.col(q)
    data = df.select(*by, qcol.cast("double").alias("_q"), F.col(value).cast("double").alias("_v"))
    data = data.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not persist:
        return _exact(spark, data, by, accuracy, max_bracket_rows)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact(spark, data, by, accuracy, max_bracket_rows)
    finally:
        data.unpersist()


def _exact(spark, data: DataFrame, by, accuracy: int, max_bracket_rows: int) -> DataFrame:
    delta = 3.0 / accuracy
    qs = sorted({r[0] for r in data.select("_q").distinct().collect()})
    # Bracket percentages for every distinct q, as one constant array.
    probes = []
    for qv in qs:
        probes += [max(0.0, qv - delta), min(1.0, qv + delta)]
    stats = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_q").alias("_q"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probes]), accuracy).alias("_p"),
    )
    rows = stats.collect()
    groups = []
    for r in rows:
        n, qv = r["n"], r["_q"]
        pos = qv * (n - 1)
        k0, k1 = math.floor(pos), math.ceil(pos)
        i = qs.index(qv)
        lo = r["_min"] if probes[2 * i] <= 0.0 else r["_p"][2 * i]
        hi = r["_max"] if probes[2 * i + 1] >= 1.0 else r["_p"][2 * i + 1]
        groups.append(
            {**{c: r[c] for c in by}, "n": n, "_k0": k0, "_k1": k1, "_frac": pos - k0,
             "_lo": lo, "_hi": hi, "_min": r["_min"], "_max": r["_max"]}
        )
    if not groups:
        return _result(spark, data, by, [])
    while True:
        gdf = _groups_frame(spark, data, by, groups)
        counted = _join_groups(data, gdf, by, len(groups)).groupBy(*by).agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
            F.approx_count_distinct(
                F.when((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")), F.col("_v"))
            ).alias("_values"),
        )
        counts = {tuple(r[c] for c in by): (r["_below"], r["_inside"], r["_values"]) for r in counted.collect()}
        for g in groups:
            below, inside, values = counts[tuple(g[c] for c in by)]
            if below > g["_k0"] or below + inside < g["_k1"] + 1:
                # The sketch missed: use the whole range, whose counts are known.
                g["_lo"], g["_hi"], below, inside, values = g["_min"], g["_max"], 0, g["n"], g["n"]
            g["_below"], g["_inside"], g["_values"] = below, inside, values
        if max(g["_values"] for g in groups) <= max_bracket_rows:
            break
        brackets = [(g["_lo"], g["_hi"]) for g in groups]
        groups = _narrow(spark, data, by, groups, accuracy)
        if brackets == [(g["_lo"], g["_hi"]) for g in groups]:  # no sketch can cut these any finer
            break
    return _select_in_brackets(spark, data, by, groups)


def _key_fields(data: DataFrame, by) -> list[T.StructField]:
    return [T.StructField(c, data.schema[c].dataType, True) for c in by]


def _groups_frame(spark, data: DataFrame, by, groups) -> DataFrame:
    fields = _key_fields(data, by) + [
        T.StructField("_lo", T.DoubleType()),
        T.StructField("_hi", T.DoubleType()),
    ]
    return spark.createDataFrame(
        [tuple(g[c] for c in by) + (g["_lo"], g["_hi"]) for g in groups], T.StructType(fields)
    )


def _narrow(spark, data: DataFrame, by, groups, accuracy: int):
    """Re-bracket groups whose bracket is still too wide, sketching only the
    rows inside their current bracket."""
    gdf = _groups_frame(spark, data, by, groups)
    inside = _join_groups(data, gdf, by, len(groups)).where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    )
    delta = 3.0 / accuracy
    keyed = {tuple(g[c] for c in by): g for g in groups}
    # Relative positions of the targets inside each bracket differ per group,
    # so sketch a fixed grid of percentages and pick the enclosing pair.
    grid = [i / 1000 for i in range(1001)]
    sk = inside.groupBy(*by).agg(
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in grid]), accuracy).alias("_p")
    )
    for r in sk.collect():
        g = keyed[tuple(r[c] for c in by)]
        m = g["_inside"]
        if m <= 1:
            continue
        r0 = (g["_k0"] - g["_below"]) / (m - 1)
        r1 = (g["_k1"] - g["_below"]) / (m - 1)
        i_lo = max(0, math.floor((r0 - delta) * 1000))
        i_hi = min(1000, math.ceil((r1 + delta) * 1000))
        g["_lo"] = r["_p"][i_lo] if i_lo > 0 else g["_lo"]
        g["_hi"] = r["_p"][i_hi] if i_hi < 1000 else g["_hi"]
    return groups


def _select_in_brackets(spark, data: DataFrame, by, groups) -> DataFrame:
    gdf = _groups_frame(spark, data, by, groups)
    inside = _join_groups(data, gdf, by, len(groups)).where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    )
    w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = inside.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = counted.select(*by, "_v", "_c", F.sum("_c").over(w).alias("_end"))
    keyed = {tuple(g[c] for c in by): g for g in groups}
    wanted = spark.createDataFrame(
        [tuple(g[c] for c in by) + (g["_k0"] - g["_below"], g["_k1"] - g["_below"]) for g in groups],
        T.StructType(_key_fields(data, by)
                     + [T.StructField("_r0", T.LongType()), T.StructField("_r1", T.LongType())]),
    )
    holds = lambda r: (F.col(r) < F.col("_end")) & (F.col(r) >= F.col("_end") - F.col("_c"))
    picked = _join_groups(ranked, wanted, by, len(groups)).where(holds("_r0") | holds("_r1")).groupBy(*by).agg(
        F.max(F.when(holds("_r0"), F.col("_v"))).alias("_a"), F.max(F.when(holds("_r1"), F.col("_v"))).alias("_b")
    )
    values = {}
    rows = picked.collect()
    if len(rows) != len(groups):
        raise RuntimeError("exact quantile selection lost a group")
    for r in rows:
        g = keyed[tuple(r[c] for c in by)]
        a, b = r["_a"], r["_b"]
        values[tuple(r[c] for c in by)] = _lerp(a, b, g["_frac"])
    out = [(*k, keyed[k]["n"], v) for k, v in values.items()]
    return _result(spark, data, by, out)


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation between neighbours, in NumPy's numerically
    symmetric form."""
    if t == 0:
        return a
    if t >= 0.5:
        return b - (b - a) * (1 - t)
    return a + (b - a) * t


def _result(spark, data: DataFrame, by, rows) -> DataFrame:
    schema = T.StructType(
        _key_fields(data, by)
        + [T.StructField("n", T.LongType()), T.StructField("quantile", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def approx_quantiles(
    df: DataFrame, value: str, by: Sequence[str], q: float, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row per group with the exact count ``n`` and ``percentile_approx``
    of ``value`` at ``q``: rank error at most ``n / accuracy``, in one
    map-side combinable pass."""
    v = F.col(value).cast("double")
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, F.lit(q), accuracy).alias("quantile")
    )
