"""Blocked series windows equal plain per-series windows, whatever the block
size: lags, leads, positions and running sums, with interleaved assets, gaps
in time, a keyless series and tiny blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline.operators.series import assign_blocks, with_neighbours


@pytest.fixture(scope="module")
def series(spark):
    # made-up readings: 3 assets, irregular times, one asset much busier
    rows = []
    for a, n, step in ((1, 300, 7), (2, 40, 301), (3, 5, 13)):
        t = 0
        for i in range(n):
            t += step + (i * 37) % 11
            rows.append((a, t, float((i * 13) % 17), (i * 7) % 3 == 0))
    # times are unique across assets too, so the keyless series has one order
    return spark.createDataFrame(rows, "asset long, t long, v double, f boolean").withColumn(
        "ts", F.timestamp_micros(F.col("t") * 1000 + F.col("asset"))
    ).withColumn("fi", F.col("f").cast("int"))


def _plain(df, keys):
    w = Window.partitionBy(*keys).orderBy("ts")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "asset", "ts",
        *[F.lag("v", k).over(w).alias(f"v_lag{k}") for k in (1, 2, 3)],
        F.lead("fi", 1).over(w).alias("fi_lead1"),
        F.row_number().over(w).alias("_pos"),
        F.sum("fi").over(run).alias("fi_run"),
    )


@pytest.mark.parametrize("rows_per_block", [1, 3, 8, 1000])
@pytest.mark.parametrize("keys", [["asset"], []], ids=["per_asset", "keyless"])
def test_blocked_equals_plain(series, rows_per_block, keys):
    got = with_neighbours(series, keys, "ts", lags={"v": 3}, leads={"fi": 1}, running=["fi"],
                          rows_per_block=rows_per_block)
    cols = ["asset", "ts", "v_lag1", "v_lag2", "v_lag3", "fi_lead1", "_pos", "fi_run"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in _plain(series, keys).select(*cols).collect())
    assert a == b


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "asset long, ts timestamp, v double")
    assert with_neighbours(empty, ["asset"], "ts", lags={"v": 2}).count() == 0
    one = spark.createDataFrame([(1, 5.0)], "asset long, v double").withColumn("ts", F.current_timestamp())
    r = with_neighbours(one, ["asset"], "ts", lags={"v": 2}, leads={"v": 1}).collect()[0]
    assert r.v_lag1 is None and r.v_lead1 is None and r._pos == 1


def test_one_early_reading_does_not_crowd_a_block(spark):
    late = spark.range(0, 20_000).select(F.lit(1).alias("asset"), (F.col("id") + 1_700_000_000).cast("timestamp").alias("ts"))
    df = late.unionByName(spark.range(1).select(F.lit(1).alias("asset"), F.lit(0).cast("timestamp").alias("ts")))
    sizes = [r["count"] for r in assign_blocks(df, ["asset"], "ts", 1_000).groupBy("_blk").count().collect()]
    assert max(sizes) <= 2_000 and sum(sizes) == 20_001
