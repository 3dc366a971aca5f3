import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from faultline.llm import quality
from tests.llm.rows import invented_text, no_documents, odd_documents, written

LABELS = "doc_id long, quality int, toxic int"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark, scratch):
    docs = written(odd_documents(spark), scratch, "documents").collect()
    written(spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, None), (3, 0, 1), (3, 1, 0)], LABELS), scratch, "labels")
    expected = []
    for d in docs:
        m = plain_measures(d.text)
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        expected.append((d.doc_id, *m, failed, not failed))
    found = quality.document_quality(spark, scratch).collect()
    assert sorted((tuple(r)[:8] for r in found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("k, n, rate", [(0, 10, 0.1), (3, 400, 0.0125), (12, 2000, 0.0125), (0, 0, 0.1), (90, 10000, 0.01), (50, 100, 0.1)])
def test_binomial_tail(spark, k, n, rate):
    exact = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)) if k <= n * rate else 1.0
    found = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
    assert found == pytest.approx(exact, rel=1e-6)


def test_cutoffs_reject_symbols_and_keep_good_documents(spark, scratch):
    rows, labels = [], []
    for i in range(1500):
        bad = i % 5 == 0
        text = invented_text(i, 70).replace(" ", "### " if bad else " ")
        rows.append((i, text, "en", "s", 1, None, None, 1))
        labels.append((i, int(not bad), 0))
    docs = written(spark.createDataFrame(rows, no_documents(spark).schema), scratch, "documents")
    written(spark.createDataFrame(labels, LABELS), scratch, "labels")
    kept = quality.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(1500) if i % 5}


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    written(spark.createDataFrame([], LABELS), scratch, "labels")
    assert quality.document_quality(spark, scratch).count() == 0
