"""Row-wise math across sensor columns, as plain Spark column expressions.

Every function skips missing values: NaN is normalised to NULL first (``nan_to_null``), because in Spark
``NaN >= x`` is true and ``greatest(x, NaN)`` is NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def recode_flag(c: str | Column) -> Column:
    """False -> 0, true -> 1, NULL stays NULL."""
    return _col(c).cast("int")


def row_total(cols: Sequence[str | Column]) -> Column:
    """Sum of the present values; 0 when none is present."""
    out = F.lit(0.0)
    for c in cols:
        out = out + F.coalesce(_col(c), F.lit(0.0))
    return out


def row_present(cols: Sequence[str | Column]) -> Column:
    """Number of non-NULL values."""
    out = F.lit(0)
    for c in cols:
        out = out + _col(c).isNotNull().cast("int")
    return out


def row_peak(cols: Sequence[str | Column]) -> Column:
    """Largest present value; NULL when none is present."""
    cols = [_col(c) for c in cols]
    if not cols:
        return F.lit(None).cast("double")
    if len(cols) == 1:
        return cols[0].cast("double")
    return F.greatest(*cols)


def row_spread(cols: Sequence[str | Column]) -> Column:
    """Population standard deviation of the present values: 0 for one value,
    NULL for none. Two-pass (mean first) for numerical stability."""
    cols = [_col(c) for c in cols]
    n = row_present(cols)
    mean = F.try_divide(row_total(cols), n)
    sq = F.lit(0.0)
    for c in cols:
        sq = sq + F.coalesce(F.pow(c - mean, 2), F.lit(0.0))
    return F.when(n > 0, F.sqrt(F.try_divide(sq, n)))


def row_count_true(flags: Sequence[str | Column]) -> Column:
    """Number of true flags; NULL and false do not count; no flags gives 0."""
    out = F.lit(0)
    for c in flags:
        out = out + F.coalesce(_col(c).cast("int"), F.lit(0))
    return out


def present_mean(values: Sequence[Column], min_count: int) -> Column:
    """Mean of the non-NULL ``values``; NULL when fewer than ``min_count`` are present."""
    n = row_present(values)
    return F.when(n >= min_count, F.try_divide(row_total(values), n))


def present_sum(values: Sequence[Column], min_count: int) -> Column:
    """Sum of the non-NULL ``values``; NULL when fewer than ``min_count`` are present."""
    n = row_present(values)
    return F.when(n >= min_count, row_total(values))


def present_sample_std(values: Sequence[Column], min_count: int = 2) -> Column:
    """Sample standard deviation (n - 1) of the non-NULL ``values``."""
    n = row_present(values)
    mean = F.try_divide(row_total(values), n)
    sq = F.lit(0.0)
    for v in values:
        sq = sq + F.coalesce(F.pow(v - mean, 2), F.lit(0.0))
    return F.when(n >= F.greatest(F.lit(min_count), F.lit(2)), F.sqrt(F.try_divide(sq, n - 1)))


# Outer white space in the Unicode sense: ASCII controls and spaces, the
# separators of category Z (no-break and ideographic spaces included), the
# file/group/record/unit separators and NEL.
_OUTER_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def clean_label(c: str | Column) -> Column:
    """Trim outer white space (Unicode spaces included) and lower-case."""
    return F.lower(F.regexp_replace(_col(c), _OUTER_SPACE, ""))
