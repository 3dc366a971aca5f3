"""Deal documents into shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, sorted by size, go one
after the other to the least loaded shard, which a heap keeps on top. Only groups that
hold a noticeable part of the corpus are scheduled one by one. The many small ones are
first bundled by hash, so the schedule has a bounded number of items at any corpus
size, and its last items are the smallest, which evens the shards out.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved
from faultline.sources.tables import read_table

SHARDS = 16
# The schedule has at most twice as many items: bundles, and groups above 1 / BUNDLES of all bytes.
BUNDLES = 16_384
# Rows that one task numbers.
SLOT_BLOCK_ROWS = 100_000


def longest_first(items: list[tuple[int, ...]], shards: int) -> list[int]:
    """The shard of each item. An item is a tuple that starts with its size; the rest
    only decides the order of equal sizes."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(items)
    for place in sorted(range(len(items)), key=lambda i: (-items[i][0], items[i][1:])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + items[place][0], shard))
        chosen[place] = shard
    return chosen


def shard(docs: DataFrame, text: Column, ident: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs``: ``ident``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's number within its shard from 0.

    Equal texts share a shard, also when that makes it the largest; NULL counts as the
    empty text. The result depends only on the rows, not on their order."""
    spark = docs.sparkSession
    text = F.coalesce(text, F.lit(""))
    rows = saved(
        docs.select(
            F.col(ident).alias("ident"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("crc"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
        ),
        "shard-rows",
    )
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("a", "b").agg(F.sum("size").alias("size"))
    large = F.col("size") * BUNDLES > total
    bundle = F.pmod(F.col("a"), F.lit(BUNDLES))
    items = (
        groups.groupBy(large.alias("large"), F.when(large, F.col("a")).otherwise(bundle).alias("a"), F.when(large, F.col("b")).alias("b"))
        .agg(F.sum("size").alias("size")).select("size", "large", "a", "b").collect()  # at most 2 * BUNDLES rows
    )
    chosen = longest_first([(i["size"], i["large"], i["a"], i["b"] or 0) for i in items], shards)
    plan = spark.createDataFrame(
        [(i["large"], i["a"], i["b"], s) for i, s in zip(items, chosen)], "large boolean, item_a long, item_b long, item_shard int"
    )
    alone, bundled = (F.broadcast(plan.where(F.col("large") == x)) for x in (True, False))
    dealt = (
        rows.join(alone.select("item_a", "item_b", F.col("item_shard").alias("own")), (F.col("a") == F.col("item_a")) & (F.col("b") == F.col("item_b")), "left")
        .drop("item_a", "item_b")
        .join(bundled.select("item_a", "item_shard"), bundle == F.col("item_a"), "left")
        .select("ident", "size", "crc", "a", F.coalesce("own", "item_shard").alias("shard"))
    )
    # Number the rows of a shard block by block: a block starts where those before it end.
    blocks = n // SLOT_BLOCK_ROWS + 1
    dealt = saved(dealt.withColumn("block", F.pmod(F.xxhash64("ident", "a"), F.lit(blocks))), "shard-dealt")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "block").orderBy("ident", "a")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
    return numbered.select(
        F.col("ident").alias(ident), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal bytes."""
    return shard(read_table(spark, base_dir, "documents"), F.col("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
