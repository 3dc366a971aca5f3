import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from faultline.llm import common, simhash
from tests.llm.rows import no_documents, odd_documents, written


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(a ^ b).count("1") <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def check_documents(rows, found):
    prints = [plain_fingerprint(r.text) for r in rows]
    label = plain_components(set(prints), 4)
    smallest = {}
    for r, p in zip(rows, prints):
        if r.doc_id is not None:
            smallest[label[p]] = min(r.doc_id, smallest.get(label[p], r.doc_id))
    expected = [(r.doc_id, f"{p:016x}", smallest.get(label[p])) for r, p in zip(rows, prints)]
    assert sorted(expected, key=str) == sorted(map(tuple, found), key=str)


def test_odd_documents_match_brute_force(spark, scratch):
    docs = written(odd_documents(spark), scratch, "documents")
    check_documents(docs.collect(), simhash.near_duplicate_documents(spark, scratch).collect())


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert simhash.near_duplicate_documents(spark, scratch).count() == 0


def test_crowded_fingerprints_stay_connected(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 3, dtype=np.int64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(150):
            p = int(c)
            for b in rng.integers(0, 63, rng.integers(1, 7)):
                p ^= 1 << int(b)
            prints.add(p)
    prints |= {int(x) for x in rng.integers(-(1 << 63), 1 << 62, 50)}
    copies = {p: int(rng.integers(1, 4)) for p in prints}
    table = spark.createDataFrame([(p, p) for p in prints for _ in range(copies[p])], "ident long, fp long")
    found = {r.fp: r.component for r in simhash.near_duplicates(table).collect()}
    label = plain_components({p & (2**64 - 1) for p in prints}, 4)
    groups = {}
    for p in prints:
        groups.setdefault(label[p & (2**64 - 1)], []).append(p)
    assert found == {p: min(g) for g in groups.values() for p in g}


def test_lookups_are_never_broadcast(spark, capsys):
    prints = simhash.saved(spark.range(1000).select(F.xxhash64("id").alias("fp"), F.lit(1).cast("long").alias("copies")), "prints")
    simhash.near_fingerprints(prints).explain()
    assert re.search(r"(\w+) \[key#\d+L\], \[at#", capsys.readouterr().out)[1] == "SortMergeJoin"


def test_large_tables_of_groups_are_never_broadcast(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(common, "SMALL_TABLE_ROWS", 3)
    docs = written(odd_documents(spark), scratch, "documents")
    found = simhash.near_duplicate_documents(spark, scratch)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    check_documents(docs.collect(), found.collect())


def test_segment_plan_covers_every_difference():
    rng = np.random.default_rng(1)
    for n in (10, 10**5, 10**8, 10**12):
        for bits in (0, 1, 3, 4, 7):
            plan = simhash.segment_plan(n, bits)
            for _ in range(200):
                flips = rng.choice(64, bits, replace=False)
                assert any(sum(a <= f < a + length for f in flips) <= radius for a, length, radius in plan)


def test_one_document_of_each_group_stays(spark, scratch):
    docs = odd_documents(spark)
    kept = simhash.keep_one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicate_documents(spark, _stored(docs, scratch)).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def _stored(docs, folder):
    written(docs, folder, "documents")
    return folder
