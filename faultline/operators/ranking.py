"""Global ranks and running sums without a single-task window.

``Window.orderBy`` with no partition (or one huge partition) sorts everything
in one task. Both helpers here split the order into buckets, total each
bucket in a small table, turn those totals into offsets with a window over
that small table, and finish with windows inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Expected rows per bucket; a bucket is ranked inside one task.
DEFAULT_BUCKET_ROWS = 1_000_000
# Tables of buckets up to this many rows are broadcast to the rows.
BROADCAST_BUCKETS_LIMIT = 1_000_000


def _eq(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def hash_prefix_digits(n_rows: int, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> int:
    """Hex digits of a uniform hash needed so buckets hold about ``bucket_rows``."""
    digits = 1
    while 16**digits * bucket_rows < n_rows and digits < 12:
        digits += 1
    return digits


def rank_by_hash(
    df: DataFrame,
    by: Sequence[str],
    hash_col: str,
    tiebreak: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``_rank``: 1-based rank within each group of ``by``, ordered by the
    lowercase hex string ``hash_col`` and then ``tiebreak``.

    Buckets are leading hex digits of the (uniform) hash, so ordering buckets
    lexically orders rows, and every bucket is small."""
    by = list(by)
    n = df.count()
    digits = hash_prefix_digits(n, bucket_rows)
    keyed = df.withColumn("_hb", F.substring(F.col(hash_col), 1, digits))
    counts = keyed.groupBy(*by, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_hb", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off")).checkpoint(eager=True)
    if offsets.count() <= BROADCAST_BUCKETS_LIMIT:  # then the rows are only shuffled to be ranked
        offsets = F.broadcast(offsets)
    joined = keyed.join(offsets, _eq(keyed, offsets, [*by, "_hb"]), "inner").drop(
        *[offsets[c] for c in [*by, "_hb"]]
    )
    wb = Window.partitionBy(*by, "_hb").orderBy(hash_col, tiebreak)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(wb)).drop("_hb", "_off")


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``{c}_cum`` for each column of ``sums``: the running sum per group of
    ``by`` in ``order`` (rows with equal ``order`` are summed in any order;
    callers pass one row per distinct order value).

    Buckets are value ranges cut at approximate quantiles of ``order`` per group;
    there are as many as the largest group needs to keep them near ``bucket_rows``."""
    by = list(by)
    largest = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    buckets = max(2, -(-largest // bucket_rows))
    accuracy = max(10_000, 20 * buckets)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*by).agg(
        F.percentile_approx(order, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_cuts")
    )
    # Sketches may differ between runs of one plan, so the cuts are fixed first.
    keys = [f"_group{i}" for i in range(len(by))]
    cuts = cuts.select(*(F.col(c).alias(k) for c, k in zip(by, keys)), "_cuts").checkpoint(eager=True)
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    joined = df.join(cuts, reduce(and_, same)).drop(*keys) if by else df.crossJoin(cuts)  # one row
    v = F.col(order)
    keyed = joined.withColumn(
        "_b", F.size(F.filter(F.col("_cuts"), lambda c: c < v)) if not descending
        else F.size(F.filter(F.col("_cuts"), lambda c: c >= v))
    ).drop("_cuts")
    per = keyed.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_{c}_t") for c in sums])
    wp = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*by, "_b", *[F.coalesce(F.sum(f"_{c}_t").over(wp), F.lit(0)).alias(f"_{c}_o") for c in sums])
    keyed = keyed.join(offsets, _eq(keyed, offsets, [*by, "_b"]), "inner").drop(
        *[offsets[c] for c in [*by, "_b"]]
    )
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    wb = Window.partitionBy(*by, "_b").orderBy(ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.withColumns(
        {f"{c}_cum": F.col(f"_{c}_o") + F.sum(c).over(wb) for c in sums}
    ).drop("_b", *[f"_{c}_o" for c in sums])
