"""Warning times and explained predictions against reference SQL, and on made-up series."""

import random

import pytest
from pyspark.sql import functions as F

from faultline.plans import alarms as A
from faultline.plans.models import saved_model
from tests.compare import check_job


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lead_time(spark, root, scale):
    found = check_job(spark, A.asset_failure_lead_time, A.ASSET_FAILURE_LEAD_TIME_SQL, root / scale, ["asset_id", "episode_start"])
    assert (found.steady_readings <= found.lead_readings).all() and (found.lead_readings <= found.n_before).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_explanations(spark, root, scale):
    found = check_job(spark, A.explain_live_failures, A.EXPLAIN_LIVE_FAILURES_SQL, root / scale, ["asset_id", "ts", "feature"], rtol=1e-7)
    linear = found.groupby(["asset_id", "ts"]).contribution.sum() + saved_model(spark, str(root / scale)).model.intercept
    assert (linear > 0).all()


def test_windows_do_not_depend_on_blocks(spark):
    rng = random.Random(8)
    rows, expected = [], {}
    for asset in range(4):
        window, failing = [], False
        for t in range(400 if asset else 3000):
            fail, predicted = rng.choice([0, 0, 0, 0, 0, 0, None, 1] if not failing else [0, 1, 1, None]), rng.choice([0, 1, 1, 1, None])
            rows.append((asset, t, fail, predicted))
            if fail != 1:
                window = [*([] if failing else window), (t, predicted)]
                failing = False
            elif not failing:
                first = next((i for i, (_, p) in enumerate(window) if p == 1), None)
                silent = max((i for i, (_, p) in enumerate(window) if p != 1), default=-1)
                expected[asset, t] = (
                    len(window), None if first is None else window[first][0], 0 if first is None else len(window) - first, len(window) - 1 - silent
                )
                failing = True
    df = spark.createDataFrame(rows, "asset_id long, t long, fail_int int, prediction int").withColumn("ts", F.timestamp_seconds("t"))
    seconds = lambda c: F.unix_seconds(c).alias(c)
    for block in (7, 100, 10_000):
        found = A.warning_times(df, rows_per_block=block).withColumns({c: seconds(c) for c in ("episode_start", "first_predicted_ts")}).collect()
        assert {(r.asset_id, r.episode_start): tuple(r)[2:] for r in found} == expected
