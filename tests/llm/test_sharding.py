import zlib
from collections import Counter, defaultdict

from faultline.llm import sharding
from tests.llm.rows import no_documents, odd_documents, written


def test_documents_are_dealt_evenly(spark, scratch):
    docs = written(odd_documents(spark, 400).where("length(text) < 20000 or text is null"), scratch, "documents").collect()
    found = sharding.sharded_documents(spark, scratch).collect()
    sizes = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((d.doc_id, *sizes(d.text)) for d in docs)
    shards, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        shards[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(loads) == set(range(16)) and max(loads.values()) < 1.1 * min(loads.values())


def test_longest_items_go_to_the_least_loaded_shard():
    assert sharding.longest_first([(5, 0), (9, 1), (4, 2), (3, 3), (2, 4)], 2) == [1, 0, 1, 0, 1]


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert sharding.sharded_documents(spark, scratch).count() == 0
