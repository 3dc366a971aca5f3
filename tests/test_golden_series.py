"""Hand-computed feature values for two small keyless series: a golden
series, and one with a NULL preset, a row with no sensors, a value equal to
its threshold and a failing last row (run again with NaN for NULL)."""

import math

import pytest
from pyspark.sql import functions as F

from faultline.operators.features import apply_baselines, fit_baselines, with_sensor_stats, with_series_features

SENSORS = ("s1", "s2", "s3")
SCHEMA = "seq long, preset_1 int, preset_2 int, s1 double, s2 double, s3 double, fail boolean"

GOLDEN = [
    (1, 1, 1, 10.0, 20.0, 30.0, False), (2, 1, 2, 12.0, 18.0, 36.0, False),
    (3, 1, 1, 20.0, 25.0, 45.0, False), (4, 2, 1, 40.0, 50.0, 60.0, True),
    (5, 2, 1, 40.0, 44.0, 90.0, True), (6, 1, 2, 15.0, 21.0, 33.0, False),
    (7, 1, 1, 11.0, 19.0, 27.0, False), (8, 2, 1, 14.0, 60.0, 31.0, False),
]
# seq: label, total, delta, delta_sum4, mean4, std3, dev_global, group_median, dev_group, peak, spread, n_high
GOLDEN_EXPECTED = {
    1: (0, 60, None, None, None, None, -19.5, 60, 0, 30, 8.164966, 0),
    2: (0, 66, 6, None, 63, 4.242641, -13.5, 67.5, -1.5, 36, 10.198039, 0),
    3: (1, 90, 24, 30, 72, 15.874508, 10.5, 60, 30, 45, 10.801234, 0),
    4: (1, 150, 60, 90, 91.5, 43.266615, 70.5, 150, 0, 60, 8.164966, 3),
    5: (1, 174, 24, 114, 120, 43.266615, 94.5, 150, 24, 90, 22.686266, 2),
    6: (0, 69, -105, 3, 120.75, 55.018179, -10.5, 67.5, 1.5, 33, 7.483315, 0),
    7: (0, 57, -12, -33, 112.5, 64.36614, -22.5, 60, -3, 27, 6.531973, 0),
    8: (None, 105, 48, -45, 101.25, 24.979992, 25.5, 150, -45, 60, 18.991226, 1),
}

MISSING = [
    (1, 1, 1, 1.0, 3.0, None, False), (2, 1, None, None, 5.0, None, False),
    (3, 1, 1, None, None, None, False), (4, 1, 1, -2.0, 4.0, 7.0, True),
]
MISSING_EXPECTED = {
    1: (0, 4, None, None, None, None, -0.5, 4, 0, 3, 1, 1),
    2: (0, 5, 1, None, 4.5, 0.707107, 0.5, None, None, 5, 0, 1),
    3: (1, 0, -5, -4, 3, 2.645751, -4.5, 4, -4, None, None, 0),
    4: (1, 9, 9, 5, 4.5, 4.50925, 4.5, 4, 5, 7, 3.741657, 1),
}
COLS = ("label", "total", "delta", "delta_sum4", "mean4", "std3", "dev_global", "group_median", "dev_group",
        "peak", "spread", "n_high")


def _features(spark, rows, rows_per_block=2_000_000):
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.withColumns({s: F.nanvl(F.col(s), F.lit(None).cast("double")) for s in SENSORS})
    stats = with_sensor_stats(df, SENSORS)
    b = fit_baselines(stats, SENSORS)
    out = apply_baselines(with_series_features(stats, [], "seq", rows_per_block=rows_per_block), b)
    return {r.seq: r for r in out.collect()}, b


def _check(got, expected):
    for seq, want in expected.items():
        row = got[seq]
        for name, w in zip(COLS, want):
            v = row[name]
            if w is None:
                assert v is None, (seq, name, v)
            else:
                assert v == pytest.approx(w, abs=1e-6), (seq, name, v, w)


@pytest.mark.parametrize("rows_per_block", [2_000_000, 2])
def test_golden_series(spark, rows_per_block):
    got, b = _features(spark, GOLDEN, rows_per_block)
    assert b.global_median == 79.5
    assert [b.thresholds[s] for s in SENSORS] == pytest.approx([39, 49.7, 59.25])
    _check(got, GOLDEN_EXPECTED)


@pytest.mark.parametrize("missing", [None, math.nan], ids=["null", "nan"])
def test_missing_values(spark, missing):
    rows = [tuple(missing if (i >= 3 and i <= 5 and v is None) else v for i, v in enumerate(r)) for r in MISSING]
    got, b = _features(spark, rows)
    assert b.global_median == 4.5
    assert [b.thresholds[s] for s in SENSORS] == pytest.approx([0.55, 4.7, 7])
    _check(got, MISSING_EXPECTED)
