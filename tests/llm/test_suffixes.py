import hashlib
import random

import numpy as np
import pyarrow as pa

from faultline.llm import suffixes
from tests.llm.rows import invented_text, no_documents, odd_documents, written


def plain_result(rows):
    """What stays of each document, from all 100-byte strings in a dictionary."""
    texts = [((r.doc_id if r.doc_id is not None else 2**63 - 1), (r.text or "").encode()) for r in rows]
    first = {}
    for doc, text in texts:
        for i in range(len(text) - 99):
            s = text[i : i + 100]
            first[s] = min(first.get(s, (doc, i)), (doc, i))
    out = []
    for r, (doc, text) in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if first[text[i : i + 100]] < (doc, i):
                gone[i : i + 100] = b"\1" * 100
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((r.doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def compare(spark, scratch, docs):
    rows = written(docs, scratch, "documents").collect()
    found = suffixes.documents_without_repeats(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_result(rows), key=str)


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(1500):
        symbols = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffixes.suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_odd_documents_match_brute_force(spark, scratch):
    compare(spark, scratch, odd_documents(spark))


def test_shared_passages_match_brute_force(spark, scratch):
    rng = random.Random(4)
    shared = [invented_text(1000 + i, 60) for i in range(6)]
    rows = []
    for i in range(80):
        parts = [invented_text(i, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage))
            parts += [passage[cut:] + passage[: cut // 2], invented_text(rng.randint(0, 90), rng.randint(0, 9))]
        text = "".join(parts)
        if rng.random() < 0.3 and text:  # a near copy with one changed character
            at = rng.randrange(len(text))
            rows.append((1000 - i, text[:at] + "#" + text[at + 1 :], "en", "s", 1, None, None, 1))
        rows.append((i, text, "en", "s", 1, None, None, 1))
    rows += [(500, "ab" * 300, "en", "s", 1, None, None, 1), (501, "z" * 99, "en", "s", 1, None, None, 1), (502, "z" * 99, "en", "s", 1, None, None, 1)]
    compare(spark, scratch, spark.createDataFrame(rows, no_documents(spark).schema))


def test_long_texts_keep_their_anchors(monkeypatch):
    text = invented_text(5, 3000).encode()
    batch = pa.RecordBatch.from_pydict({"doc": [7, 8], "tag": [1, 2], "text": [b"short", text]})

    def anchors(*at_once):
        found = pa.Table.from_batches(suffixes._cut_texts(iter([batch]), *at_once)).to_pylist()
        return sorted((r["doc"], r["tag"], r["start"] + i, r["start"] + r["at"], r["anchor"]) for r in found for i in range(r["strings"]))

    expected = anchors()
    assert [a[2] for a in expected] == list(range(len(text) - 99))
    monkeypatch.setattr(suffixes, "_PLACE_BITS", np.uint64(12))  # too few for the whole text
    assert len(text) > 1 << 12 and anchors(1000) == expected


def test_slices_of_texts_find_the_same_repeats(spark):
    shared = invented_text(1, 90)
    texts = [invented_text(10 + i, 7 * i) + shared[11 * i :] + invented_text(30 + i, 20) + shared[: 40 * i] for i in range(8)]
    rows = spark.createDataFrame([(i, 0, t.encode()) for i, t in enumerate(texts)], "doc long, tag long, text binary")

    def covered(*at_once):
        return {(r.doc, b) for r in suffixes.repeated_spans(rows, *at_once).collect() for b in range(r.start, r.stop)}

    whole = covered()
    assert len(whole) > 1000 and covered(130) == whole


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert suffixes.documents_without_repeats(spark, scratch).count() == 0


def test_texts_stay_readable(spark, scratch):
    docs = odd_documents(spark)
    kept = suffixes.remove_repeats(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert {r.doc_id for r in kept.collect()} >= set(range(60))
