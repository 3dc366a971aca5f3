"""Exact row-offset windows over long ordered series, without one task per series.

``Window.partitionBy(asset)`` sends a whole series to one task, so an asset
holding a third of all rows would be processed by a single core. Here every
long series is cut into blocks of about equal row count, and windows run per
(series, block). Rows near a block edge -- the first
``K + L`` and last ``K + L`` of each block, for ``K`` lags and ``L`` leads --
are copied into a small edge table, re-windowed per series, and their values
replace the block-local ones. Positions and running sums get per-block offsets
from a table with one row per block.

The result equals a plain per-series window exactly, whatever the block size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Expected rows per block. Large enough that per-block overhead is negligible,
# small enough that a block always fits one task.
DEFAULT_ROWS_PER_BLOCK = 2_000_000

# No series is cut into more blocks than this; beyond it, blocks grow.
MAX_BLOCKS = 10_000

# Above this many cuts the table of cuts is joined without a broadcast hint.
BROADCAST_SERIES_LIMIT = 2_000_000


def _eq(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _order_value(df: DataFrame, order_by: str) -> F.Column:
    """The order column as a number: microseconds for timestamps, days for
    dates, the value itself for numbers."""
    dtype = df.schema[order_by].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(order_by)).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(order_by)).cast("double")
    return F.col(order_by).cast("double")


def assign_blocks(
    df: DataFrame,
    series_by: Sequence[str],
    order_by: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``_blk``: a block number per series, increasing with ``order_by``.

    A series of more than ``rows_per_block`` rows is cut at quantiles of its order, so
    blocks hold about as many rows each, however unevenly the rows are spread. Shorter
    series stay in one block."""
    return _blocked(df, series_by, order_by, rows_per_block)[0]


def _blocked(df: DataFrame, series_by: Sequence[str], order_by: str, rows_per_block: int) -> tuple[DataFrame, bool]:
    """``assign_blocks``, and whether any series was cut."""
    o = _order_value(df, order_by)
    counts = df.groupBy(*series_by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_block)
    most = counts.agg(F.count(F.lit(1)), F.max("_n")).first()
    if not most[0]:
        return df.withColumn("_blk", F.lit(0).cast("long")), False
    blocks = min(MAX_BLOCKS, -(-most[1] // rows_per_block))
    grid = F.array(*(F.lit(i / blocks) for i in range(1, blocks)))
    cuts = df.groupBy(*series_by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(o, grid, max(10_000, 20 * blocks)).alias("_cuts")
    ).where(F.col("_n") > rows_per_block)
    # A series shorter than the longest needs only every so many of the cuts.
    own = F.ceil(F.col("_n") / rows_per_block)
    needed = F.transform(
        F.sequence(F.lit(1), F.greatest(F.least(own, F.lit(blocks)) - 1, F.lit(1)).cast("int")),
        lambda i: F.get("_cuts", F.least(F.floor(i * blocks / own).cast("int"), F.lit(blocks - 1)) - 1),
    )
    # Sketches may differ between runs of one plan, so the cuts are fixed first.
    keys = [f"_series{i}" for i in range(len(series_by))]
    cuts = cuts.select(*(F.col(c).alias(k) for c, k in zip(series_by, keys)), needed.alias("_cuts")).checkpoint(eager=True)
    right = F.broadcast(cuts) if most[0] * blocks <= BROADCAST_SERIES_LIMIT else cuts
    if series_by:
        same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(series_by, keys)]
        joined = df.join(right, reduce(and_, same), "left").drop(*keys)
    else:
        joined = df.crossJoin(F.broadcast(cuts))  # one row
    before = F.size(F.filter(F.col("_cuts"), lambda c: c < o))
    return joined.withColumn("_blk", F.when(F.col("_cuts").isNotNull(), before).otherwise(0).cast("long")).drop("_cuts"), True


def with_neighbours(
    df: DataFrame,
    series_by: Sequence[str],
    order_by: str,
    lags: Mapping[str, int] | None = None,
    leads: Mapping[str, int] | None = None,
    running: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    positions: bool = True,
) -> DataFrame:
    """Add, per series ordered by ``order_by`` (unique within a series):

    * ``{c}_lag{k}`` for ``k`` in 1..lags[c]: the value ``k`` rows earlier;
    * ``{c}_lead{k}`` for ``k`` in 1..leads[c]: the value ``k`` rows later;
    * ``_pos``: the 1-based position in the series, if ``positions`` are asked for;
    * ``{c}_run``: running sum of ``c`` up to and including the row.

    Values beyond the series ends are NULL, as with ``lag``/``lead``.
    """
    lags = dict(lags or {})
    leads = dict(leads or {})
    series_by = list(series_by)
    max_lag = max(lags.values(), default=0)
    max_lead = max(leads.values(), default=0)
    band = max_lag + max_lead
    base_cols = df.columns

    blocked, cut = _blocked(df, series_by, order_by, rows_per_block)
    placed = ["_pos"] if positions else []

    def neighbour_cols(w):
        out = {}
        for c, k in lags.items():
            for i in range(1, k + 1):
                out[f"{c}_lag{i}"] = F.lag(F.col(c), i).over(w)
        for c, k in leads.items():
            for i in range(1, k + 1):
                out[f"{c}_lead{i}"] = F.lead(F.col(c), i).over(w)
        return out

    out_cols = [
        *base_cols,
        *[f"{c}_lag{i}" for c, k in lags.items() for i in range(1, k + 1)],
        *[f"{c}_lead{i}" for c, k in leads.items() for i in range(1, k + 1)],
        *placed,
        *[f"{c}_run" for c in running],
    ]
    if not cut:  # every series is one block
        w = Window.partitionBy(*series_by).orderBy(order_by)
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        place = {"_pos": F.row_number().over(w).cast("long")} if positions else {}
        sums = {f"{c}_run": F.sum(F.col(c)).over(so_far) for c in running}
        return df.withColumns({**neighbour_cols(w), **place, **sums}).select(*out_cols)

    w_blk = Window.partitionBy(*series_by, "_blk").orderBy(order_by)
    w_all = w_blk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_run = w_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    main = blocked.withColumns(
        {
            "_rn": F.row_number().over(w_blk),
            "_cnt": F.count(F.lit(1)).over(w_all),
            **{f"_{c}_lrun": F.sum(F.col(c)).over(w_run) for c in running},
            **neighbour_cols(w_blk),
        }
    )

    # Offsets of each block: rows and running sums of all earlier blocks.
    per_block = main.groupBy(*series_by, "_blk").agg(
        F.max("_cnt").alias("_bcnt"),
        *[F.sum(F.col(c)).alias(f"_{c}_bsum") for c in running],
    )
    w_prev = Window.partitionBy(*series_by).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_block.select(
        *series_by,
        "_blk",
        F.coalesce(F.sum("_bcnt").over(w_prev), F.lit(0)).alias("_off"),
        *[
            F.coalesce(F.sum(f"_{c}_bsum").over(w_prev), F.lit(0)).alias(f"_{c}_off")
            for c in running
        ],
    )
    keyed = main.join(offsets, _eq(main, offsets, [*series_by, "_blk"]), "inner").drop(
        *[offsets[c] for c in [*series_by, "_blk"]]
    )
    keyed = keyed.withColumns(
        {
            "_pos": F.col("_off") + F.col("_rn"),
            **{f"{c}_run": F.col(f"_{c}_off") + F.col(f"_{c}_lrun") for c in running},
        }
    )

    if band == 0:
        return keyed.select(*out_cols)

    affected = (F.col("_rn") <= max_lag) | (F.col("_rn") > F.col("_cnt") - max_lead)
    near_edge = (F.col("_rn") <= band) | (F.col("_rn") > F.col("_cnt") - band)
    interior = keyed.where(~affected).select(*out_cols)
    # The edge table holds at most 2 * band rows per block, so a per-series
    # window over it is small even for the busiest series.
    edge = keyed.where(near_edge).drop(*[c for c in neighbour_cols(w_blk)])
    w_edge = Window.partitionBy(*series_by).orderBy(order_by)
    fixed = edge.withColumns(neighbour_cols(w_edge)).where(affected).select(*out_cols)
    return interior.unionByName(fixed)
