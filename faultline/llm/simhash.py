"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of a text's shingles
have it. Fingerprints that differ in few bits are found by multi-index hashing: cut into
segments, two such fingerprints nearly agree in one of them at least. Every fingerprint
therefore looks up its segments, and all values within a small Hamming ball around
them, in a table of everyone's segments, and the full distance decides. Linked
fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import give_back_memory, join_hint, saved, unused_name
from faultline.llm.components import components
from faultline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Shingles whose bits are counted at once.
_SLICE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 if it has no words.

    ``bytes`` methods lower-case A-Z only and split at the six ASCII white-space
    characters only."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, _SLICE), np.uint64)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))
            del texts
            give_back_memory()

    return of_texts(text.cast("binary"))


def segment_plan(n: int, max_bits: int) -> list[tuple[int, int, int]]:
    """Segments as (first bit, length, radius) that make looking up ``n`` fingerprints cheapest.

    If two fingerprints differ in at most ``max_bits`` bits, they differ in at most ``radius`` bits in one
    of the segments. Longer segments have rarer values but need larger balls."""
    plans = []
    for parts in range(1, max_bits + 2):
        radius, rest = divmod(max_bits, parts)
        cuts = [64 * i // parts for i in range(parts + 1)]
        plan = [(a, b - a, radius - (i > rest)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        plan = [p for p in plan if p[2] >= 0]
        cost = sum(sum(comb(length, r) for r in range(radius + 1)) * (1 + n / 2.0**length) for _, length, radius in plan)
        plans.append((cost, plan))
    return min(plans)[1]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has distinct longs ``fp`` and ``copies``, how many documents share each. In a
    crowded part of the table most pairs are connected anyway through its most copied
    fingerprint, the centre: two less copied ones that both differ from it in at most half of
    ``max_bits`` bits are not listed. As each such detour leads to a more copied
    fingerprint, no connection gets lost."""
    plan = segment_plan(fingerprints.count(), max_bits)
    fp, key = F.col("fp"), F.col("key")

    def segment(i: int, start: int, length: int) -> Column:
        """The segment's value, with its number in the top bits where there are several."""
        mask = (1 << length) - 1 if length < 64 else -1
        return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(i << 60))

    def ball(i: int, start: int, length: int, radius: int) -> Column:
        flips = (sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(length), r))
        signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips))
        return F.transform(signed, lambda m: segment(i, start, length).bitwiseXOR(m))

    segments = F.array(*(segment(i, start, length) for i, (start, length, _) in enumerate(plan)))
    table = fingerprints.select(fp, "copies", F.explode(segments).alias("key"))
    centres = table.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("copies", "fp")).alias("centre"))
    crowded = saved(centres.where(F.col("n") > 2).select(key.alias("crowded"), "centre"), "crowded")
    table = table.join(crowded.hint(join_hint(crowded.count())), key == F.col("crowded"), "left").select(key.alias("at"), fp.alias("other"), "centre")
    lookups = fingerprints.select(fp, "copies", F.explode(F.concat(*(ball(i, *p) for i, p in enumerate(plan)))).alias("key"))

    apart = lambda x, y: F.bit_count(x.bitwiseXOR(y))
    other, centre = F.col("other"), F.col("centre.fp")
    implied = (
        (other != centre) & (F.struct("copies", "fp") < F.col("centre"))
        & (apart(other, centre) <= max_bits // 2) & (apart(fp, centre) <= max_bits // 2)
    )
    near = (fp < other) & (apart(fp, other) <= max_bits) & ~F.coalesce(implied, F.lit(False))
    # Each fingerprint makes dozens of lookups. Spark estimates their size from the few bytes they are made from, so
    # it would gather them for a broadcast.
    return lookups.join(table.hint("merge"), (key == F.col("at")) & near).select(fp.alias("a"), other.alias("b"))


def near_duplicates(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of each fingerprint in ``rows`` (``ident``, ``fp``): ``fp`` and ``component``, the smallest
    ``ident`` of all documents reachable over links. NULL idents are no group's smallest unless
    it has no other."""
    prints = saved(rows.groupBy("fp").agg(F.count(F.lit(1)).alias("copies"), F.min("ident").alias("first")), "fingerprints")
    groups = saved(components(near_fingerprints(prints, max_bits)), "fingerprint-groups")
    how = join_hint(prints.count())
    linked = prints.select("fp", "first").join(groups.hint(how), F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    return saved(linked.join(smallest.hint(how), "root").select("fp", "component"), "fingerprint-components")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, base_dir, "documents")
    rows = saved(docs.select(F.col("doc_id").alias("ident"), fingerprint(F.col("text")).alias("fp")), "simhash")
    groups = near_duplicates(rows)
    return rows.join(groups.hint(join_hint(groups.count())), "fp").select(
        F.col("ident").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest doc_id stays, once.

    Of a group without any doc_id, one document stays for each fingerprint."""
    prints = saved(
        docs.select(F.col("doc_id").alias("ident"), F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text")).alias("fp")), "simhash"
    )
    groups = near_duplicates(prints)
    first = prints.join(groups.hint(join_hint(groups.count())), "fp").where(F.col("ident").eqNullSafe(F.col("component")))
    kept = first.groupBy("ident", "fp").agg(F.min("text_hash").alias("text_hash"))
    text_hash = unused_name(docs.columns, "text_hash")
    marked = docs.withColumn(text_hash, F.xxhash64("text"))
    same = (marked[text_hash] == kept["text_hash"]) & marked["doc_id"].eqNullSafe(kept["ident"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", text_hash]).select(*docs.columns)
