"""Training jobs: split, scaler, folds and weights against DuckDB reference
queries; logistic fits against independent NumPy solvers on collected rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from faultline.operators.sampling import ceil_fraction, holdout_split


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("reading_id"), (F.col("id") % 2).cast("int").alias("label"))
    a = {r.reading_id for r in holdout_split(df).where("is_test").collect()}
    b = {r.reading_id for r in holdout_split(df.repartition(7).orderBy(F.rand(3))).where("is_test").collect()}
    assert a == b and len(a) == ceil_fraction(1003, 0.2) == 201


def test_split_leaves_rows_where_they_are(spark):
    """Neither many features nor hashes are shuffled to find the test rows, and copies still split exactly."""
    df = spark.range(0, 5000).select(F.col("id").alias("reading_id"), F.rand(1).alias("x"))
    split = holdout_split(df)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    order = sorted(range(5000), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert {r.reading_id for r in split.where("is_test").collect()} == set(order[:1000])
    copies = spark.range(0, 1003).select((F.col("id") % 2).alias("reading_id"))
    assert holdout_split(copies).where("is_test").count() == 201


def _newton_l2(X, y, w, C, pen):
    b = np.zeros(X.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-X @ b))
        g = C * X.T @ (w * (p - y)) + pen * b
        H = C * (X * (w * p * (1 - p))[:, None]).T @ X + np.diag(pen)
        d = np.linalg.solve(H, g)
        b -= d
        if np.abs(d).max() < 1e-13:
            break
    return b


def _fista_l1(X, y, w, C, iters=200000):
    L = C * 0.25 * np.linalg.eigvalsh((X * w[:, None]).T @ X).max()
    b = np.zeros(X.shape[1])
    z, t = b.copy(), 1.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ z))
        g = C * X.T @ (w * (p - y))
        nb = z - g / L
        nb = np.sign(nb) * np.maximum(np.abs(nb) - 1 / L, 0)
        nt = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = nb + (t - 1) / nt * (nb - b)
        if np.abs(nb - b).max() < 1e-13:
            b = nb
            break
        b, t = nb, nt
    return b
