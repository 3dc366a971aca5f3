"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a sample of vectors is cut into parts of equal size that keep
neighbours together. A small classifier then learns which parts a vector's neighbours lie
in. It files every vector under its likeliest part, and sends every query to the few
likeliest ones, whose vectors are all compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved
from faultline.sources.tables import read_table

NEAREST = 20
# Vectors that the partition is learned from.
SAMPLE_VECTORS = 10_000
# At most so many parts, and a tenth of a part's vectors at least must be in the sample.
PARTS = 64
PART_VECTORS = 400
# Share of a sampled vector's neighbours that must lie in the parts a query visits.
RECALL = 0.97
GRAPH_NEIGHBOURS = 10
# Queries that a task holds at once, about so many, and tasks that share the vectors which these are compared with.
BLOCK_QUERIES = 20_000
SHARES = 16
# Products of vectors that are summed at once.
_SUMS = 1 << 16


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The ``k`` vectors of largest inner product for each vector, without itself."""
    k = min(k, len(vectors) - 1)
    found = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), 1000):
        scores = vectors[start : start + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found[start : start + len(scores)] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 12) -> np.ndarray:
    """Divide the graph's nodes into ``parts`` of about equal size with few edges between them.

    Starts from halves along the direction of largest spread, again and again. Then nodes move to
    the part that holds most of their neighbours, those that gain most first, while it has room."""
    part = np.zeros(len(vectors), np.int64)
    queue = [(np.arange(len(vectors)), 0, parts)]
    while queue:
        nodes, first, count = queue.pop()
        if count == 1 or len(nodes) < 2:
            part[nodes] = first
            continue
        spread = vectors[nodes] - vectors[nodes].mean(axis=0)
        direction = np.linalg.eigh(spread.T @ spread)[1][:, -1]
        order, left = np.argsort(spread @ direction, kind="stable"), count // 2
        cut = len(nodes) * left // count
        queue += [(nodes[order[:cut]], first, left), (nodes[order[cut:]], first + left, count - left)]
    room = int(np.ceil(1.1 * len(vectors) / parts))
    edges = np.concatenate([np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()]), np.stack([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])], axis=1)
    for _ in range(sweeps):
        links = np.bincount(edges[0] * parts + part[edges[1]], minlength=len(vectors) * parts).reshape(-1, parts)
        best = links.argmax(axis=1)
        gain = links[np.arange(len(part)), best] - links[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """Softmax classifier from a vector to the parts of its neighbours."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, steps: int = 100):
        around = np.concatenate([part[graph], part[:, None]], axis=1)
        wanted = np.bincount((np.arange(len(part))[:, None] * parts + around).ravel(), minlength=len(part) * parts).reshape(-1, parts)
        wanted = wanted / wanted.sum(axis=1, keepdims=True)
        self.scale = float(np.sqrt((vectors**2).sum(axis=1).mean())) or 1.0
        x = self._inputs(vectors)
        self.weights = np.zeros((x.shape[1], parts))
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):  # Adam on the whole sample
            gradient = x.T @ (self._shares(x) - wanted) / len(x) + 1e-5 * self.weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            self.weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([vectors / self.scale, np.ones((len(vectors), 1))], axis=1)

    def _shares(self, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest parts of each vector, likeliest first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")[:, :count]

    def visits(self, vectors: np.ndarray, graph: np.ndarray, recall: float = RECALL) -> int:
        """How many of its likeliest parts a vector must visit to meet ``recall`` of its neighbours."""
        order = self.likeliest(vectors, self.weights.shape[1])
        turn = np.argsort(order, axis=1)
        needed = turn[np.arange(len(vectors))[:, None], order[:, 0][graph]]
        return int(np.quantile(needed, recall)) + 1


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def routed(router: Router | None, vector: Column, count: int) -> Column:
    """The likeliest parts of each vector; part 0 if there is only one."""

    @F.pandas_udf("array<int>")
    def parts_of(vectors: pd.Series) -> pd.Series:
        if router is None or not len(vectors):
            return pd.Series([[0]] * len(vectors))
        return pd.Series(list(router.likeliest(_matrix(vectors), count).astype(np.int32)))

    return parts_of(vector)


class Shortlist:
    """The nearest vectors that some queries have met so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, visits: list[np.ndarray]):
        self.ids, self.vectors = ids, vectors
        self.visits = np.zeros((len(ids), 1 + max((int(v.max()) for v in visits), default=0)), bool)
        for row, parts in enumerate(visits):
            self.visits[row, parts] = True
        self.near = np.full((len(ids), NEAREST), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), NEAREST), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, part: np.ndarray) -> None:
        """Compare vectors with the queries that visit their parts."""
        known = part < self.visits.shape[1]
        ids, vectors, part = ids[known], vectors[known], part[known]
        visiting = np.flatnonzero(self.visits[:, np.unique(part)].any(axis=1))
        for start in range(0, len(visiting), 256):
            rows = visiting[start : start + 256]
            scores = self.vectors[rows] @ vectors.T
            scores[~self.visits[rows][:, part] | (self.ids[rows, None] == ids)] = -np.inf
            k = min(NEAREST, len(ids))
            least = np.maximum(self.scores[rows, -1], -np.partition(-scores, k - 1, axis=1)[:, k - 1])
            least -= 1e-9 * np.maximum(1.0, np.abs(least))
            query, near = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            # Sum anew in a fixed order, so that equal vectors get equal scores.
            exact = [
                (vectors[near[i : i + _SUMS]] * self.vectors[rows[query[i : i + _SUMS]]]).sum(axis=1) for i in range(0, len(near), _SUMS)
            ]
            owner = np.concatenate([np.repeat(np.arange(len(rows)), NEAREST), query])
            met = np.concatenate([self.near[rows].ravel(), ids[near]])
            score = np.concatenate([self.scores[rows].ravel(), *exact])
            order = np.lexsort((met, -score, owner))
            best = order[np.searchsorted(owner[order], np.arange(len(rows)))[:, None] + np.arange(NEAREST)]
            self.near[rows], self.scores[rows] = met[best], score[best]

    def found(self) -> pa.RecordBatch:
        """What is on the list: query_id, vec_id and score."""
        query, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(self.near[query, place]), pa.array(self.scores[query, place])], ["query_id", "vec_id", "score"]
        )


def nearest_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest vectors within each group of rows (``group``, ``part``, ``id``, ``vector``, ``visits``).

    A group's rows follow each other: first its queries, whose part is -1, then its candidates in order of their parts. A
    query leaves with one short list, however many parts it visits."""
    group, asked, short = None, [], None
    for batch in batches:
        groups, part, ids = (batch.column(c).to_numpy() for c in ("group", "part", "id"))
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
        turns = np.flatnonzero((np.diff(groups) != 0) | (np.diff(part) != 0)) + 1
        start = 0
        for stop in [*turns.tolist(), len(ids)]:
            last = stop == len(ids) or groups[stop] != groups[start] or part[start] < 0
            if stop - start < PART_VECTORS and not last:
                continue  # small parts are compared together
            if groups[start] != group:
                if short:
                    yield short.found()
                group, asked, short = groups[start], [], None
            if part[start] < 0:
                visits = batch.column("visits").slice(start, stop - start).to_pylist()
                asked.append((ids[start:stop], vectors[start:stop], [np.array(v) for v in visits]))
            elif asked or short:
                if not short:
                    short = Shortlist(*(np.concatenate(x) for x in list(zip(*asked))[:2]), [v for a in asked for v in a[2]])
                    asked = []
                short.meet(ids[start:stop], vectors[start:stop], part[start:stop])
            start = stop
    if short:
        yield short.found()


def nearest(vectors: DataFrame, queries: Column) -> DataFrame:
    """The ``NEAREST`` found vectors of largest inner product for every row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller vec_id. Rows without an id, and vectors that are NULL, empty, zero or hold a NULL or
    non-finite component, take no part; nor do those of another length than most. Of rows with equal vec_id,
    that with the smallest vector counts."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").alias("id"), e.cast("array<double>").alias("vector"), queries.alias("asked")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    )
    usable = saved(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")), "usable-vectors")
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    length, n = lengths or (0, 0)
    usable = usable.where(F.size("vector") == length)

    parts = int(min(PARTS, max(1, n // PART_VECTORS)))
    router, visited = None, 1
    if parts > 1:
        share = min(1.0, 1.2 * SAMPLE_VECTORS / n)
        drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = np.unique(_matrix(r.vector for r in usable.where(drawn).orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_VECTORS).collect()), axis=0)
        parts = min(parts, len(sample) // 20)
        if parts > 1:
            graph = neighbour_graph(sample)
            router = Router(sample, graph, balanced_parts(sample, graph, parts), parts)
            visited = router.visits(sample, graph)

    if router is None:
        parts = 1
    filed = saved(usable.withColumn("parts", routed(router, F.col("vector"), visited)), "routed-vectors")

    # Every block of queries meets all vectors, which are dealt evenly to a few tasks.
    blocks = filed.where("asked").count() // BLOCK_QUERIES + 1
    block, share = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit("share")), F.lit(SHARES))
    first = block * SHARES
    asked = filed.where("asked").select(
        F.explode(F.sequence(first, first + (SHARES - 1))).alias("group"), F.lit(-1).alias("part"), "id", "vector", F.col("parts").alias("visits")
    )
    index = filed.select(
        F.explode(F.sequence(share, share + (blocks - 1) * SHARES, F.lit(SHARES).cast("long"))).alias("group"),
        F.col("parts")[0].alias("part"), "id", "vector", F.lit(None).cast("array<int>").alias("visits"),
    )
    grouped = asked.unionByName(index).repartitionById(blocks * SHARES, F.col("group").cast("int")).sortWithinPartitions("group", "part")
    found = grouped.mapInArrow(nearest_by_group, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
