"""Connected components of a graph given as links, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import join_hint, saved


def _towards_minimum(links: DataFrame, keep_larger: bool, how: str) -> DataFrame:
    """Relink each node's neighbours (``a`` has neighbour ``b``) to the smallest of them and the node.
    ``how`` is the hint for joining one row per node."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
    joined = links.join(least.hint(how), F.col("a") == F.col("n"))
    if keep_larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.where(F.col("n") != F.col("m")).select(F.col("n").alias("a"), F.col("m").alias("b"))
    return joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (long columns ``a`` and ``b``) to ``root``, the smallest node it reaches.

    Alternates two steps until nothing changes: link all larger neighbours of a node, then all
    smaller ones, to the node's smallest neighbour. This flattens every component
    into a star around its smallest node in a number of rounds that grows with the
    logarithm of its size. Only sums over the links reach the driver."""
    down = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = saved(down.distinct(), "links"), None
    how = join_hint(2 * current.count())  # relinking never adds links
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_minimum(both, keep_larger=True, how=how).distinct()
        current = saved(_towards_minimum(larger, keep_larger=False, how=how).distinct(), "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
