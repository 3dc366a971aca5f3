"""Remove text that repeats earlier text, found by sorting suffixes.

Any 100 bytes that occur twice hold the same anchor, the 40-byte string of lowest hash in
them. Anchors thus cut each document into stretches, and only stretches around an anchor
that occurs elsewhere can repeat anything. Where an anchor's surroundings differ between
occurrences, a suffix array over them tells which 100-byte strings recur, and
each recurrence but the earliest is removed.

The suffix array is built by grouping. Suffixes are first grouped by their Lyndon prefix,
then each group's order is emitted. Neither step renames or recurses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.common import give_back_memory, saved, unused_name
from faultline.sources.tables import read_table

REPEAT_BYTES = 100
ANCHOR_BYTES = 40
# Texts hashed together, and symbols sorted together, in one go.
HASH_BATCH_BYTES = 500_000
SORT_BATCH_SYMBOLS = 200_000

# Enough for places in two batches of HASH_BATCH_BYTES.
_PLACE_BITS = np.uint64(25)
_BASE = 0x9E3779B97F4A7C15


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in lexicographic order. The last symbol must be smaller than all others.

    Groups start as equal first symbols and are taken from the highest down. Every member of a
    group points to the nearest earlier suffix of a lower group; that suffix goes on
    with the group's prefix, as often as members follow each other, and moves behind those of
    its own group that do not. In the end suffixes share a group if they share their Lyndon
    prefix, and sort by what follows it, which the second pass hands out from the smallest on."""
    n = len(symbols)
    array = np.asarray(symbols)
    by_symbol = np.argsort(array, kind="stable")
    ordered = array[by_symbol]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, n])
    order, place, group, size = by_symbol.tolist(), [0] * n, [0] * n, [0] * n
    for at, s in enumerate(order):
        place[s] = at
    first = np.empty(n, np.int64)
    first[by_symbol] = np.repeat(starts, sizes)
    group = first.tolist()
    for s, k in zip(starts.tolist(), sizes.tolist()):
        size[s] = k

    lower = [-1] * n
    end = n
    while end > 0:
        start = group[order[end - 1]]
        follows: dict[int, int] = {}
        for s in sorted(order[start:end]) if end - start > 1 else (order[start],):
            p = s - 1
            while p >= 0 and group[p] > start:
                p = lower[p]
            if p >= 0 and group[p] == start:
                p = lower[p]
                if p >= 0:
                    follows[p] += 1
            elif p >= 0:
                follows[p] = 1
            lower[s] = p
        end = start
        if not follows:
            continue
        times = set(follows.values())
        for t in sorted(times, reverse=True):
            moved: dict[int, int] = {}
            for p in follows if len(times) == 1 else [p for p, k in follows.items() if k == t]:
                g = group[p]
                size[g] -= 1
                to, at = g + size[g], place[p]
                other = order[to]
                order[at], order[to], place[other], place[p] = other, p, at, to
                moved[g] = moved.get(g, 0) + 1
            for g, k in moved.items():
                new = g + size[g]
                size[new] = k
                for p in order[new : new + k]:
                    group[p] = new

    free, unplaced = list(range(n)), bytearray(b"\1") * n
    order[0] = n - 1
    unplaced[n - 1] = 0
    for i in range(n):
        p = order[i] - 1
        while p >= 0 and unplaced[p]:
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            unplaced[p] = 0
            p = lower[p]
    return order


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the polynomial's base, and their inverses."""
    n = 1 << bits
    return np.cumprod(np.full(n, _BASE, np.uint64)), np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))


class _Hashes:
    """Hashes of all stretches of a text, from running sums of a polynomial."""

    letters = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        powers, self.inverse = (x[:n] for x in _powers(max(n.bit_length(), HASH_BATCH_BYTES.bit_length())))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.letters[data] * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def stretches(texts: list[bytes]) -> pd.DataFrame:
    """Cut texts into stretches: all starts of 100-byte strings that have the same anchor.

    Per stretch: ``text`` (index), ``start`` (of the first string), ``strings`` (how many start there),
    ``anchor`` and ``around`` (hashes of the anchor and of all the stretch's bytes) and ``at`` (the anchor's
    distance from the start)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    names = ("text", "start", "strings", "anchor", "around", "at")
    if len(data) < REPEAT_BYTES:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    hashes = _Hashes(data)
    anchors = hashes.of(slice(0, len(data) + 1 - ANCHOR_BYTES), slice(ANCHOR_BYTES, None))
    # The lowest hash of every window, leftmost of equals, from minima towards and from block borders.
    width = REPEAT_BYTES - ANCHOR_BYTES + 1
    keyed = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    blocks = np.append(keyed, np.full(-len(keyed) % width, ~np.uint64(0))).reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(keyed) - width + 1
    lowest = (np.minimum(back[:strings], onwards[width - 1 : len(keyed)]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    of_text = np.repeat(np.arange(len(texts)), lengths)[:strings]
    starts = np.flatnonzero(np.arange(strings) + REPEAT_BYTES <= ends[of_text])
    if not len(starts):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
    chosen = lowest[starts]
    cut = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, count = starts[cut], np.diff(np.r_[cut, len(starts)])
    text, anchor = of_text[first], chosen[cut]
    around = hashes.of(first, first + count - 1 + REPEAT_BYTES)
    values = (text, first - (ends - lengths)[text], count, anchors[anchor].view(np.int64), around.view(np.int64), anchor - first)
    return pd.DataFrame(dict(zip(names, values)))


def _batches(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes add up to about ``most``."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


_STRETCH = "anchor long, around long, doc long, tag long, start int, strings int, at int"


def _cut_texts(batches: Iterator[pa.RecordBatch], at_once: int = HASH_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts. Texts longer than ``at_once`` are hashed in slices, which overlap
    so that every 100-byte string lies whole in the one slice that it starts in."""
    for batch in batches:
        yield from _cut_batch(batch, at_once)
        del batch
        give_back_memory()


def _cut_batch(batch: pa.RecordBatch, at_once: int) -> Iterator[pa.RecordBatch]:
    overlap = REPEAT_BYTES - 1
    doc, tag, texts = (batch.column(i).to_pylist() for i in range(3))
    doc, tag = np.array(doc, np.int64), np.array(tag, np.int64)
    slices = [(i, begin) for i, t in enumerate(texts) for begin in range(0, max(len(t) - overlap, 1), at_once)]
    row, offset = np.array(slices, np.int64).reshape(-1, 2).T
    for part in _batches([min(len(texts[i]) - begin, at_once + overlap) for i, begin in slices], at_once):
        found = stretches([texts[i][begin : begin + at_once + overlap] for i, begin in slices[part]])
        which = part.start + found["text"].to_numpy()
        found["start"] += offset[which]
        columns = [found["anchor"], found["around"], doc[row[which]], tag[row[which]], *(found[c].astype("int32") for c in ("start", "strings", "at"))]
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c)) for c in columns], names=[f.split()[0] for f in _STRETCH.split(", ")])


def _quote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted stretches of each text, without their anchors."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
            for w in wanted:
                start, anchor = w["start"], w["start"] + w["at"]
                end = start + w["strings"] - 1 + REPEAT_BYTES
                rows.append((w["anchor"], doc, w["tag"], start, text[start:anchor], text[anchor + ANCHOR_BYTES : end]))
        yield pd.DataFrame(rows, columns=["anchor", "doc", "tag", "start", "left", "right"])
        del batch, rows
        give_back_memory()


def _longest_shared(parts: list[bytes]) -> list[int]:
    """For each of several different or equal strings, the longest prefix that another one has too."""
    shared = [0] * len(parts)
    order = sorted(range(len(parts)), key=parts.__getitem__)
    for i, j in zip(order, order[1:]):
        a, b = parts[i], parts[j]
        n = min(len(a), len(b))
        if a[:n] != b[:n]:
            different = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
            n = ((different & -different).bit_length() - 1) // 8
        shared[i], shared[j] = max(shared[i], n), max(shared[j], n)
    return shared


def shared_surroundings(rows: list[tuple]) -> dict[tuple[int, bytes, bytes], list[tuple[int, int, int]]]:
    """What other occurrences of an anchor can have in common with each of ``rows``.

    A row is (anchor, doc, tag, start, left, right) with the bytes on both sides of the anchor, all
    rows of one anchor. Bytes further out than any other row agrees lie in no recurring string.
    Returns the distinct surroundings that can hold one, with their places (doc, tag, start)."""
    lefts = _longest_shared([r[4][::-1] for r in rows])
    rights = _longest_shared([r[5] for r in rows])
    found: dict[tuple[int, bytes, bytes], list[tuple[int, int, int]]] = {}
    for (anchor, doc, tag, start, left, right), before, behind in zip(rows, lefts, rights):
        if before + ANCHOR_BYTES + behind >= REPEAT_BYTES:
            cut = len(left) - before
            found.setdefault((anchor, left[cut:], right[:behind]), []).append((doc, tag, start + cut))
    return found


def recurring(surroundings: dict[tuple[int, bytes, bytes], list[tuple[int, int, int]]]) -> Iterator[tuple[int, int, int, int]]:
    """Which 100-byte strings of ``surroundings`` (see above) start earlier elsewhere among them.

    Yields (doc, tag, start, stop) for each run of bytes to remove. One symbol stands for
    an anchor, so strings are equal if the symbols are."""
    symbols: list[int] = []
    owners, firsts, names = list(surroundings.values()), [], {}
    ends = 257 + len(owners)
    whose: list[int] = []
    for i, (anchor, left, right) in enumerate(surroundings):
        firsts.append(len(symbols))
        strings = len(left) + ANCHOR_BYTES + len(right) - REPEAT_BYTES + 1
        symbols += [b + 1 for b in left]
        symbols.append(257 + names.setdefault(anchor, len(names)))
        symbols += [b + 1 for b in right]
        symbols.append(ends + i)  # differs from all others
        whose += [i] * strings + [-1] * (len(symbols) - firsts[-1] - strings)
    symbols.append(0)
    whose.append(-1)
    length = REPEAT_BYTES - ANCHOR_BYTES + 1
    text = np.array(symbols, np.uint32).tobytes()
    starts = [s for s in suffix_order(symbols) if whose[s] >= 0]  # suffixes that begin a 100-byte string
    again: dict[tuple[int, int], list[int]] = {}
    for _, equal in groupby(starts, lambda s: text[4 * s : 4 * (s + length)]):
        found = [(doc, start + s - firsts[whose[s]], tag) for s in equal for doc, tag, start in owners[whose[s]]]
        if len(found) > 1:
            earliest = min(found)[:2]
            for doc, start, tag in found:
                if (doc, start) > earliest:
                    again.setdefault((doc, tag), []).append(start)
    for (doc, tag), covered in again.items():
        covered.sort()
        begin = previous = covered[0]
        for s in covered[1:]:
            if s > previous + REPEAT_BYTES:
                yield doc, tag, begin, previous + REPEAT_BYTES
                begin = s
            previous = s
        yield doc, tag, begin, previous + REPEAT_BYTES


def _sort_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort suffixes around anchors; all rows of an anchor arrive one after the other."""
    held: dict = {}
    symbols = 0
    rows: list[tuple] = []

    def sorted_out() -> pd.DataFrame:
        return pd.DataFrame(list(recurring(held)), columns=["doc", "tag", "start", "stop"])

    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if rows and row[0] != rows[0][0]:
                found = shared_surroundings(rows)
                held |= found
                symbols += sum(len(left) + len(right) + 2 for _, left, right in found)
                rows = []
                if symbols >= SORT_BATCH_SYMBOLS:
                    yield sorted_out()
                    held, symbols = {}, 0
            rows.append(row)
    held |= shared_surroundings(rows)
    if held:
        yield sorted_out()
    held, rows = {}, []
    give_back_memory()


def repeated_spans(texts: DataFrame, at_once: int = HASH_BATCH_BYTES) -> DataFrame:
    """Byte spans (``start``, ``stop``; they may overlap) that repeat earlier text, by ``doc`` and ``tag``.

    ``texts`` has ``doc`` (its order decides what is earlier), ``tag`` (tells texts of equal ``doc`` apart) and
    ``text`` in bytes. A byte is covered if a 100-byte string over it also starts in a smaller ``doc``,
    or further left in the same one. Texts are hashed in slices of ``at_once`` bytes."""
    cut = texts.select("doc", "tag", "text").mapInArrow(lambda batches: _cut_texts(batches, at_once), _STRETCH)
    anchor = Window.partitionBy("anchor")
    same = anchor.orderBy("around", "doc", "start")
    to_anchor = texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranked = (
        cut.repartition(int(to_anchor), "anchor")
        .withColumns({"before": F.lag("around").over(same), "least": F.min("around").over(anchor), "most": F.max("around").over(anchor)})
        .withColumn("leads", F.col("before").isNull() | (F.col("before") != F.col("around")))
        # A stretch that occurs once, around an anchor that occurs once, repeats nothing.
        .withColumn("source", F.last(F.when(F.col("leads"), F.struct("doc", "start")), ignorenulls=True).over(same))
        .where(~F.col("leads") | (F.col("least") != F.col("most")))
        .drop("before", "least", "most", "around")
    )
    ranked = saved(ranked, "stretches")
    later = ranked.where(~F.col("leads") & (F.struct("doc", "start") > F.col("source")))
    whole = later.select("doc", "tag", "start", (F.col("start") + F.col("strings") + (REPEAT_BYTES - 1)).alias("stop"))

    wanted = ranked.where("leads").groupBy("doc", "tag").agg(F.collect_list(F.struct("anchor", "tag", "start", "strings", "at")).alias("wanted"))
    quoted = texts.join(wanted, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("doc", "text", "wanted").mapInPandas(
        _quote, "anchor long, doc long, tag long, start int, left binary, right binary"
    )
    sorted_out = quoted.repartition(int(to_anchor), "anchor").sortWithinPartitions("anchor").mapInPandas(
        _sort_groups, "doc long, tag long, start int, stop int"
    )
    return whole.unionByName(sorted_out)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``repeats`` as last column: ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Documents are ordered by doc_id, NULL last; documents of equal id are not earlier than each
    other. NULL counts as the empty text."""
    name, doc, tag, text = (unused_name(docs.columns, x) for x in ("repeats", "doc_order", "text_tag", "text_bytes"))
    texts = docs.withColumns({
        doc: F.coalesce("doc_id", F.lit((1 << 63) - 1)), tag: F.crc32(F.coalesce("text", F.lit(""))),
        text: F.coalesce("text", F.lit("")).cast("binary"),
    })
    spans = repeated_spans(texts.select(F.col(doc).alias("doc"), F.col(tag).alias("tag"), F.col(text).alias("text")))
    spans = saved(spans.distinct().groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated-spans")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        give_back_memory()
        rows = []
        for text, found in zip(texts, spans):
            kept, end, n = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in found) if found is not None else ():
                if start > end or n == 0:
                    n += 1
                    kept.append(text[end:start])
                end = max(end, stop)
            kept.append(text[end:])
            left = b"".join(kept)
            rows.append((left, len(text), len(text) - len(left), n))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(spans, (texts[doc] == spans["doc"]) & (texts[tag] == spans["tag"]), "left")
    return joined.select(*(texts[c] for c in docs.columns), cut_out(texts[text], spans["spans"]).alias(name))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once text that repeats earlier text is removed."""
    found = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "repeats.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with repeated text cut out. Characters that a cut splits go too, and so do documents
    that lose all their text; others stay as they are."""
    found = without_repeats(docs)
    repeats = found[found.columns[-1]]
    kept = F.when(repeats["n_removed"] == 0, found["text"]).otherwise(_readable(repeats["kept"]))
    return found.where((repeats["n_removed"] == 0) | (F.octet_length(repeats["kept"]) > 0)).select(
        *(kept.alias(c) if c == "text" else found[c] for c in docs.columns)
    )


def _readable(text: Column) -> Column:
    """Bytes as text, without the remains of characters cut in two."""

    @F.pandas_udf("string")
    def decoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t.decode("utf-8", "ignore"), na_action="ignore")

    return decoded(text)
