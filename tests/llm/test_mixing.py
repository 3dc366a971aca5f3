import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from faultline.llm import mixing
from tests.llm.rows import invented_text, no_documents, odd_documents, written


def plain_targets(sizes):
    """Share out all words by weight, again and again, until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, rest = {}, set(order), float(sum(sizes.values()))
    while True:
        level = rest / sum(weight[s] for s in free) if free else 0
        full = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = 3 * sizes[s]
            rest -= target[s]
        free -= full


def check(docs, found):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = Counter()
    for d in docs:
        sizes[d.source] += size(d.text)
    targets = plain_targets(sizes)
    expected = Counter((d.doc_id, size(d.text), sizes[d.source], round(targets[d.source], 3)) for d in docs)
    assert expected == Counter((r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in found)
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in found)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in found:
        taken[r.target] += r.taken
        longest[r.target] = max(longest[r.target], r.size)
    same = Counter(t for t in targets.values())
    for t, words in taken.items():
        assert abs(words - t * same[t]) <= longest[t] * same[t], (t, words)


def test_odd_documents_meet_their_targets(spark, scratch):
    docs = written(odd_documents(spark).where("text is null or length(text) < 20000"), scratch, "documents").collect()
    found = mixing.mixed_documents(spark, scratch).collect()
    check(docs, found)
    again = mixing.mixed_documents(spark, scratch).repartition(3).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_longer_documents_are_preferred(spark):
    rows = [(i, invented_text(i, 10 if i % 2 else 90), "en", f"s{i % 3}", 1, "x", "y", 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, no_documents(spark).schema)
    mixed = mixing.mix(docs, F.length("text"), ["doc_id"]).select("doc_id", "mix.copies").collect()
    mean = lambda odd: sum(r.copies for r in mixed if r.doc_id % 2 == odd) / 1500
    assert mean(0) > 1.1 * mean(1) > 0


def test_copies_become_rows(spark, scratch):
    docs = odd_documents(spark)
    written(docs, scratch, "documents")
    found = {r.doc_id: r for r in mixing.mixed_documents(spark, scratch).where("size > 0").collect()}
    mixed = mixing.take_mix(spark, docs, scratch)
    assert mixed.columns == docs.columns
    for i, n in Counter(r.doc_id for r in mixed.where("doc_id < 60 and doc_id <> 7").collect()).items():
        assert found[i].taken == n * found[i].size


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert mixing.mixed_documents(spark, scratch).count() == 0
