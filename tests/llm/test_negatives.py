import re

import numpy as np
from pyspark.sql import functions as F

from faultline.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, vector string, block int"


def brute_force(rows):
    usable = {}
    for i, v, label in rows:
        if None in (i, v, label) or None in v or not np.isfinite(v).all():
            continue
        whole = np.floor(256 * np.array(v, np.float64)).astype(int)
        if i not in usable or (label, whole.tolist()) < (usable[i][0], usable[i][1].tolist()):
            usable[i] = (label, whole)
    lengths = [len(v) for _, v in usable.values()]
    usual = min(set(lengths), key=lambda n: (-lengths.count(n), n), default=0)
    usable = {i: x for i, x in usable.items() if len(x[1]) == usual}
    out = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, (other, w) in usable.items() if j != a)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, k) for s, k, other in scored if other != label and -50 * positive <= -100 * s <= -95 * positive]
            out |= {(a, j, r, k, -positive, -s) for r, (s, k) in enumerate(inside[:3], 1)}
    return out


def mined(spark, rows):
    df = spark.createDataFrame([(i, v, label, 0, "x", 0) for i, v, label in rows], SCHEMA)
    found = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 200)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 12))
    rows = []
    for i in range(700):
        label = int(rng.integers(0, 5))
        rows.append((i, (0.5 * centres[label] + 0.6 * centres[0] + 0.3 * rng.normal(size=12)).astype(np.float32).tolist(), label))
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(60)]  # equal vectors, and so equal scores
    rows += [rows[10], rows[11], rows[30], (40, rows[41][1], 0)]  # repeated rows and a repeated id
    rows += [(2000, None, 1), (2010, [], 1), (2020, [0.0] * 12, 1), (2030, [1.0] * 11 + [None], 1), (2040, [float("nan")] * 12, 1)]
    rows += [(2050, [float("inf")] * 12, 1), (2060, [1.0] * 12, None), (None, [1.0] * 12, 1), (2070, [1.0] * 3, 1), (2080, [1.0] * 12, 77)]
    expected = brute_force(rows)
    assert len(expected) > 300
    assert mined(spark, rows) == expected


def test_repeated_anchors_are_never_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 10)
    rows = [(i, [1.0 + i, 2.0], i % 2, 0, "x", 0) for i in range(100)]
    negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).explain()
    assert set(re.findall(r"(\w+) \[block#\d+L\], \[block#", capsys.readouterr().out)) == {"SortMergeJoin"}


def test_blocks_meet_no_more_groups_than_the_anchors_fill(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    pairs = spark.sparkContext.accumulator(0)
    find = negatives._find_negatives

    def counted(batches):
        for batch in batches:
            pairs.add(len(batch))
            yield from find(iter([batch]))

    monkeypatch.setattr(negatives, "_find_negatives", counted)
    rows = [(i, [1.0 + i % 7, 2.0 + i % 5], i % 2) for i in range(400)]
    assert mined(spark, rows) == brute_force(rows)
    assert pairs.value <= 9 * 3  # 9 blocks of vectors, and 40 anchors


def test_large_components_stay_exact(spark):
    rows = [(i, [200_000.0 - i, 1.0 + i / 256, -3.0], i % 2) for i in range(30)] + [(40, [1.0, 0.5, -3.0], 0)]
    assert mined(spark, rows) == brute_force(rows)


def test_few_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(10, [1.0, 2.0], 1)]) == set()
    assert mined(spark, [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [0.9, 1.5], 2)]) == {(10, 11, 1, 12, 327680, 256 * 230 + 512 * 384)}
