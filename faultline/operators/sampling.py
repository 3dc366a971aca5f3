"""Repeatable sampling: holdout split, stratified folds and class weights.

Row order comes from ``md5('<seed>:' || id)`` in lowercase hex, then the id,
so the split is the same whatever the partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.ranking import BROADCAST_BUCKETS_LIMIT, rank_by_hash

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 6
CLASS0_WEIGHTS = (0.2, 0.4, 0.6, 0.8)
# Leading digits of the hashes by which rows are counted at once, 4,096 counts.
HASH_DIGITS = 3


def hash_key(id_col: str, seed: int = SEED) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def ceil_fraction(n: int, fraction: float) -> int:
    """Exact ceil(fraction * n), reading ``fraction`` as the decimal it prints as."""
    f = Fraction(str(fraction))
    return -((-n * f.numerator) // f.denominator)


def _last_hash(keyed: DataFrame, n_first: int) -> str | None:
    """The hash up to which there are exactly ``n_first`` rows in the order of ``_h``, so that the rows need no ranking.
    None if there is no such hash, since the rows on both sides of the cut are alike or have none."""
    prefix, left = "", n_first
    while len(prefix) < 32:
        inside = keyed.where(F.col("_h").startswith(prefix)) if prefix else keyed
        digits = len(prefix) + HASH_DIGITS
        counts = inside.groupBy(F.substring("_h", 1, digits).alias("p")).count().orderBy("p").collect()
        for found, n in counts:
            if n >= left:
                break
            left -= n
        else:
            return None
        if found is None:
            return None
        prefix = found
        if n == left:  # all rows that begin so belong to the first
            return prefix.ljust(32, "f")
    return None


def holdout_split(
    df: DataFrame,
    id_col: str = "reading_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_test``: the first ceil(test_fraction * n) rows of each group of
    ``by`` in hash order are test rows, the rest training rows."""
    by = list(by)
    keyed = df.withColumn("_h", hash_key(id_col, seed))
    if not by:
        last = _last_hash(keyed, ceil_fraction(df.count(), test_fraction))
        if last is not None:
            return keyed.withColumn("is_test", F.coalesce(F.col("_h") <= last, F.lit(True))).drop("_h")
        ranked = rank_by_hash(keyed, by, "_h", id_col)
        cut = F.lit(ceil_fraction(df.count(), test_fraction))
        return ranked.withColumn("is_test", F.col("_rank") <= cut).drop("_h", "_rank")

    # Only the rows whose hash begins like that of their group's last test row need ranking.
    f = Fraction(str(test_fraction))
    keyed = keyed.where(reduce(and_, (F.col(c).isNotNull() for c in by))).withColumn("_p", F.substring("_h", 1, HASH_DIGITS))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(*by, "_p").agg(F.count(F.lit(1)).alias("_c")).select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_p").alias("_start"), "_c",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"), F.sum("_c").over(whole).alias("_n"),
    )
    left = F.expr(f"(_n * {f.numerator} + {f.denominator - 1}) div {f.denominator}") - F.col("_before")
    starts = starts.withColumn("_left", left).drop("_before", "_n").checkpoint(eager=True)
    if starts.count() <= BROADCAST_BUCKETS_LIMIT:
        starts = F.broadcast(starts)
    same = [F.col(c) == F.col(f"_by{i}") for i, c in enumerate(by)]
    placed = keyed.join(starts, reduce(and_, same) & F.col("_p").eqNullSafe(F.col("_start")))
    divided = (F.col("_left") > 0) & (F.col("_left") < F.col("_c"))
    rank = F.row_number().over(whole.orderBy("_h", id_col))
    split = placed.where(~divided).withColumn("is_test", F.col("_left") > 0).unionByName(
        placed.where(divided).withColumn("is_test", rank <= F.col("_left"))
    )
    return split.select(*df.columns, "is_test")


def stratified_folds(
    df: DataFrame,
    label: str = "label",
    id_col: str = "reading_id",
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold`` (0..folds-1): within each class, rows ranked from 1 in hash
    order go to fold (rank - 1) mod folds, so fold sizes per class differ by at
    most one. ``_inner`` is the next digit, (rank - 1) // folds mod folds, a
    second stratified assignment used for folds nested inside a fold."""
    keyed = df.withColumn("_h", hash_key(id_col, seed))
    ranked = rank_by_hash(keyed, [label], "_h", id_col)
    r = F.col("_rank") - 1
    return ranked.withColumns(
        {"fold": (r % folds).cast("int"), "_inner": (F.floor(r / folds) % folds).cast("int")}
    ).drop("_h", "_rank")


def class_weight(label: str, w0: float | F.Column) -> F.Column:
    """Weight ``w0`` for class 0 and ``1 - w0`` for class 1."""
    w0c = w0 if isinstance(w0, F.Column) else F.lit(float(w0))
    return F.when(F.col(label) == 1, F.lit(1.0) - w0c).otherwise(w0c)


def with_class_weights(df: DataFrame, label: str = "label", weights: Sequence[float] = CLASS0_WEIGHTS) -> DataFrame:
    """One row per input row and class-0 weight ``w0``, with its ``weight``."""
    out = df.withColumn("w0", F.explode(F.array(*[F.lit(float(w)) for w in weights])))
    return out.withColumn("weight", class_weight(label, F.col("w0")))
