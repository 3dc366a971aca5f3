"""How often rows are shuffled on the way to the features, counted in the plans."""

from pyspark.sql import functions as F

from faultline.operators.cleaning import latest_per_key
from faultline.operators.sampling import ceil_fraction, hash_key, holdout_split
from faultline.operators.series import with_neighbours


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _readings(spark, n=400):
    return spark.range(n).select(
        (F.col("id") % 5).alias("asset_id"), F.col("id").alias("ts"), (F.col("id") * 7 % 11).cast("double").alias("total")
    )


def test_short_series_are_shuffled_once(spark):
    df = with_neighbours(_readings(spark), ["asset_id"], "ts", lags={"total": 1}, leads={"total": 1}, running=["total"])
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    cut = with_neighbours(_readings(spark), ["asset_id"], "ts", lags={"total": 1}, leads={"total": 1}, running=["total"], rows_per_block=30)
    assert df.schema == cut.schema
    assert sorted(df.collect(), key=str) == sorted(cut.collect(), key=str)


def test_latest_row_carries_each_value_once(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5, 1, "a"), (1, 1, 5, 2, "b"), (1, 1, None, 9, "c"), (None, 1, None, 3, "d"), (None, 1, None, 4, None)],
        "asset_id long, ts long, loaded_at long, reading_id long, note string",
    )
    latest = latest_per_key(rows)
    assert "max_by" not in _plan(latest)
    assert latest.columns == rows.columns
    assert {tuple(r) for r in latest.collect()} == {(1, 1, 5, 2, "b"), (None, 1, None, 4, None)}


def test_holdout_of_groups_ranks_only_rows_at_the_cut(spark):
    rows = spark.range(9000).select(F.col("id").alias("reading_id"), F.when(F.col("id") % 3 > 0, 1).otherwise(2).alias("model_id"))
    rows = rows.union(rows.where("reading_id < 50"))
    split = holdout_split(rows, by=["model_id"])
    assert split.columns == [*rows.columns, "is_test"]
    hashed = rows.select("*", hash_key("reading_id").alias("h")).collect()
    for model in (1, 2):
        order = sorted((r.h, r.reading_id) for r in hashed if r.model_id == model)
        wanted = [i for _, i in order[:ceil_fraction(len(order), 0.2)]]
        assert sorted(wanted) == sorted(r.reading_id for r in split.where(F.col("is_test") & (F.col("model_id") == model)).collect())
    ranked = [line for line in _plan(split).splitlines() if "Exchange hashpartitioning" in line]
    assert len(ranked) == 1
