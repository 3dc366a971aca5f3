"""Mine hard negatives: for an anchor and a vector like it, the most similar vectors of other labels
that are still clearly less similar.

Vectors lie in blocks, dimension by dimension. For each anchor, a block's dimensions are read in
descending order of the anchor's components. After every few dimensions, the smallest and largest values
of those left to read bound each score from both sides, and candidates that cannot matter any more
leave the bitmap. What stays to the end has exact scores. The first search finds each anchor's
positives among its own label; their scores then give the windows in which the second one looks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved

POSITIVES = 5
NEGATIVES = 3
# A negative's score in percent of the positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95
# Components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers.
SCALE = 256
# Larger components could take a score beyond a long.
LARGEST = 2.0**18
BLOCK_VECTORS = 4_000
BLOCK_ANCHORS = 1_000
# The bitmap shrinks so many times on the way through the dimensions.
STEPS = 8


class _Block:
    """The vectors of a block by dimension, with the range of each."""

    def __init__(self, rows: pa.StructArray):
        self.ids = rows.field("id").to_numpy()
        self.labels = rows.field("label").to_numpy()
        vectors = rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)
        # Scores of small numbers are exact in floating point, which is faster.
        self.small = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * SCALE * LARGEST < 2.0**53
        self.columns = np.ascontiguousarray(vectors.T, np.float64 if self.small else np.int64)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, shrink) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of the rows in ``alive`` that ``shrink(lower, upper)`` never rules out."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        anchor = anchor[order].astype(self.columns.dtype)
        ends = np.sort(np.stack([anchor * self.low[order], anchor * self.high[order]]), axis=0)
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
        scores = np.zeros(len(alive), self.columns.dtype)
        read, step = 0, -(-len(order) // STEPS)
        while len(alive):
            keep = shrink(scores + least[read], scores + most[read])
            if not keep.all():
                alive, scores = alive[keep], scores[keep]
            if read == len(order):
                break
            some = slice(read, read + step)
            scores = scores + anchor[some] @ self.columns[order[some]][:, alive]
            read = min(read + step, len(order))
        return alive, scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, those of smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:count]


def _highest(count: int):
    """Rules out what ``count`` others surely beat."""

    def shrink(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        if len(lower) <= count:
            return np.ones(len(lower), bool)
        return upper >= np.partition(lower, len(lower) - count)[len(lower) - count]

    return shrink


def _inside(positives: np.ndarray, count: int):
    """Rules out what lies outside all windows, or below ``count`` others that surely lie in each of them."""
    begins, ends = LEAST_PERCENT * positives, MOST_PERCENT * positives
    begin, end, last_begin, first_end = begins.min(), ends.max(), begins.max(), ends.min()

    def shrink(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        keep = (100 * upper >= begin) & (100 * lower <= end)
        common = lower[(100 * lower >= last_begin) & (100 * upper <= first_end)]
        if len(common) >= count:
            keep &= upper >= np.partition(common, len(common) - count)[len(common) - count]
        return keep

    return shrink


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, pa.StructArray]]:
    for batch in batches:
        for i in range(len(batch)):
            yield _Block(batch.column("candidates")[i].values), batch.column("anchors")[i].values


def _find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best vectors of an anchor's own label in one block."""
    for block, anchors in _pairs(batches):
        vectors = anchors.field("vector").flatten().to_numpy().reshape(len(anchors), -1)
        found = []
        for anchor, label, vector in zip(anchors.field("id").to_numpy(), anchors.field("label").to_numpy(), vectors):
            rows, scores = block.scan(vector, np.flatnonzero((block.labels == label) & (block.ids != anchor)), _highest(POSITIVES))
            best = _best(scores, block.ids[rows], POSITIVES)
            found.append((np.full(len(best), anchor), block.ids[rows[best]], scores[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor_id", "positive_id", "positive_score"])


def _find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best vectors of other labels in one block, for each positive of an anchor."""
    for block, anchors in _pairs(batches):
        vectors = anchors.field("vector").flatten().to_numpy().reshape(len(anchors), -1)
        found = [(np.zeros(0, np.int64),) * 5]
        for i, (anchor, label, vector) in enumerate(zip(anchors.field("id").to_numpy(), anchors.field("label").to_numpy(), vectors)):
            positives = anchors.field("positives")[i].values
            ids, wanted = positives.field("id").to_numpy(), positives.field("score").to_numpy()
            rows, scores = block.scan(vector, np.flatnonzero(block.labels != label), _inside(wanted, NEGATIVES))
            for positive, score in zip(ids, wanted):
                inside = np.flatnonzero((LEAST_PERCENT * score <= 100 * scores) & (100 * scores <= MOST_PERCENT * score))
                best = inside[_best(scores[inside], block.ids[rows[inside]], NEGATIVES)]
                same = np.ones(len(best), np.int64)
                found.append((anchor * same, positive * same, score * same, block.ids[rows[best]], scores[best]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)


def _usable(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Rows that take part, as ``id``, ``label``, ``vector`` in whole numbers and ``asked``."""
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"),
        F.struct(
            F.col("label").cast("long").alias("label"),
            F.transform(e, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("asked"),
        ).alias("row"),
    )
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Hard negatives for every row of ``vectors`` (``vec_id``, ``label``, ``embedding``) where ``anchors`` holds.

    A score is the inner product of two vectors of whole numbers (see ``SCALE``); higher ones come first, ties by
    smaller vec_id. The ``POSITIVES`` first other rows of an anchor's label are its positives. For each, returns
    the ``NEGATIVES`` first rows of other labels whose score lies between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the
    positive's: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id, label or vector, with a NULL, non-finite or huge component (``LARGEST``), or with another
    number of components than most take no part. Of rows with equal vec_id, that with the smallest label and vector does."""
    rows = _usable(vectors, anchors)
    total = rows.count()
    parts = total // BLOCK_VECTORS + 1
    blocks = saved(
        rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("block")).agg(F.collect_list(F.struct("id", "label", "vector")).alias("candidates")),
        "vector-blocks",
    )
    asked = rows.where("asked").drop("asked")

    def searched(anchors: DataFrame, find, schema: str) -> DataFrame:
        """What ``find`` yields for groups of anchors with each block."""
        group = F.pmod(F.xxhash64("id"), F.lit(anchors.count() // BLOCK_ANCHORS + 1))
        groups = anchors.groupBy(group).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        everywhere = groups.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("block"))
        # Spark estimates the repeated groups as if each occurred once, so it would gather them for a broadcast.
        return everywhere.join(blocks.hint("merge"), "block").select("anchors", "candidates").mapInArrow(find, schema)

    def first(found: DataFrame, count: int, name: str, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    positives = searched(asked, _find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = first(positives, POSITIVES, "positive", "anchor_id").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    known = saved(asked.join(chosen, "id"), "positives")
    negatives = searched(
        known, _find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return first(negatives, NEGATIVES, "negative", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
