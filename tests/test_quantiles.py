"""Exact quantiles equal NumPy's linear interpolation, also when the bracket
must be narrowed several times (low sketch accuracy, tiny brackets), with
ties, NULL values, a NULL group key and a one-row group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 5000), np.round(rng.normal(size=5000), 2))]
    rows += [(None, 1.0), (None, 3.0), (9, 4.5), (1, None), (2, float("nan"))]
    return spark.createDataFrame(rows, "g int, v double"), rows


def _expected(rows, q):
    out = {}
    for g in {r[0] for r in rows}:
        vs = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        out[g] = (len(vs), float(np.quantile(vs, q)))
    return out


@pytest.mark.parametrize("q", [0.5, 0.85, 0.0, 1.0])
@pytest.mark.parametrize("accuracy,bracket", [(10_000, 2_000_000), (20, 50), (5, 3)])
def test_exact_quantiles(values, q, accuracy, bracket):
    df, rows = values
    got = {r.g: (r.n, r.quantile) for r in exact_quantiles(df, "v", ["g"], q, accuracy, bracket).collect()}
    want = _expected(rows, q)
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert got[g][1] == pytest.approx(want[g][1], abs=1e-12)


def test_per_group_quantile_column(values):
    df, rows = values
    df = df.withColumn("q", F.when(F.col("g") == 0, 0.85).otherwise(0.5))
    got = {r.g: r.quantile for r in exact_quantiles(df, "v", ["g"], "q", 20, 50).collect()}
    assert got[0] == pytest.approx(_expected(rows, 0.85)[0][1])
    assert got[1] == pytest.approx(_expected(rows, 0.5)[1][1])


def test_approx_within_rank_error(values):
    df, rows = values
    got = {r.g: r.quantile for r in approx_quantiles(df, "v", ["g"], 0.5, 100).collect()}
    for g, (n, _) in _expected(rows, 0.5).items():
        vs = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        below, at_or_below = (vs < got[g]).sum(), (vs <= got[g]).sum()
        assert below <= 0.5 * n + 0.01 * n and at_or_below >= 0.5 * n - 0.01 * n


def test_tied_values_are_one_row_to_the_ranking_task(spark):
    df = spark.range(0, 50_000).select(F.when(F.col("id") % 5 < 4, 3.0).otherwise(F.col("id").cast("double")).alias("v"))
    values = np.array([3.0 if i % 5 < 4 else float(i) for i in range(50_000)])
    for q in (0.5, 0.79, 0.9):
        assert exact_quantiles(df, "v", [], q, 100, 1_000).first().quantile == pytest.approx(np.quantile(values, q))
