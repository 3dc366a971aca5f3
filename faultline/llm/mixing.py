"""Mix sources so that each contributes its target share of words.

Targets share out the corpus by source weight, with a ceiling of a few times what
a source has. A document's expected copies follow from its source's rate, tilted
a little towards longer documents. Their whole part is taken for certain; the rest is an
inclusion probability for Pareto order sampling: documents are ranked by random odds over
inclusion odds, and the best ranked are taken until the source's target is filled.

Random odds come from a hash of the document, so reruns agree. Ranks are never
assigned globally: a histogram of the ranking keys finds the one bucket where a source's
target fills up, only that bucket is sorted, and every document is then compared
with its source's last key. Python runs nowhere on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved, small_or_shuffled, unused_name, word_count
from faultline.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# How far expected copies lean towards longer documents, 0 (not at all) to 1.
LENGTH_TILT = 0.5
KEY_BUCKETS = 4096
# Length preferences are whole multiples of this, so that their sums are exact.
_PREFERENCE_STEPS = 1000
_HASH_RANGE = 1 << 52


def source_targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, ceiling: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, get ``weights`` in turn. All sizes together are
    shared by weight; a source stops at ``ceiling`` times its own size and the
    others share the excess. Sources sorted by ceiling over weight reach it in that order, so
    running sums give the level at which the rest is shared."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*(F.lit(int(w)) for w in weights))
    weighted = totals.withColumns(
        {"_w": F.get(cycle, F.pmod(place, F.lit(len(weights)))), "_full": F.col("source_size") * ceiling}
    )
    order = Window.orderBy(F.col("_full") / F.col("_w"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0))) / F.sum("_w").over(onwards)
    levelled = weighted.withColumn("_level", level)
    reached = F.when(F.col("_level") <= F.col("_full") / F.col("_w"), F.col("_level"))
    shared = F.max(reached).over(everything)
    return levelled.withColumn("_shared", shared).select(
        *totals.columns, F.least(F.col("_w") * F.col("_shared"), F.col("_full").cast("double")).alias("target")
    )


def _unit(*of: Column) -> Column:
    """A repeatable number in (0, 1) for each document."""
    return (F.pmod(F.xxhash64(*of), F.lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE


def mix(docs: DataFrame, size: Column, ident: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a struct ``mix`` with the
    document's ``size``, its ``source_size``, the source's ``target`` and ``copies``, the number of
    times to take it (0 to ``MAX_REPEATS``).

    ``ident`` names the columns whose values draw a document's random odds; rows equal in all of
    them are taken together. Documents of size 0 count for nothing and are never taken."""
    keep = list(docs.columns if keep is None else keep)
    n, s, u = (unused_name(docs.columns, x) for x in ("mix_size", "mix_source", "mix_unit"))
    sized = docs.select(*keep, size.alias(n), F.col("source").alias(s), _unit(*(F.col(c) for c in ident)).alias(u))
    narrow = saved(sized.select(n, s, u), "mix-sizes").where(F.col(n) > 0)

    totals = narrow.groupBy(F.col(s).alias("source")).agg(F.sum(n).alias("source_size"), F.count(F.lit(1)).alias("_n"))
    everyone = docs.select("source").distinct()  # sources of empty documents take part in the order
    totals = everyone.join(totals, everyone["source"].eqNullSafe(totals["source"]), "left").select(
        everyone["source"], F.coalesce("source_size", F.lit(0)).alias("source_size"), "_n"
    )
    plan = saved(source_targets(totals), "mix-targets")

    def preference(of) -> Column:
        """How much a document is preferred: 0 for the shortest, near 1 for very long ones."""
        mean = of("source_size") / of("_n")
        return F.floor(_PREFERENCE_STEPS * F.col(n) / (F.col(n) + mean))

    def draw(of) -> tuple[Column, Column]:
        """A document's certain copies and its ranking key, from the columns ``of`` its source."""
        rate = of("_rate")
        lean = F.least(rate, MAX_REPEATS - rate) * LENGTH_TILT
        expected = rate + lean * (preference(of) - of("_preferred") / of("source_size")) / _PREFERENCE_STEPS
        whole = F.floor(expected)
        chance = expected - whole
        # Random odds over inclusion odds, against the source's mean inclusion odds, on a scale from 0 to 1.
        odds = F.col(u) / (1 - F.col(u)) * (1 - chance) / chance
        typical = rate - F.floor(rate)
        scaled = odds * F.when(typical > 0, typical / (1 - typical)).otherwise(1.0)
        return whole, F.when(chance > 0, scaled / (1 + scaled))

    def of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        right = small_or_shuffled(table)
        return rows.join(right, rows[s].eqNullSafe(right["source"]), "left").drop("source")

    means = of_source(narrow, plan).groupBy(F.col(s).alias("_s")).agg(F.sum(preference(F.col) * F.col(n)).alias("_preferred"))
    plan = saved(
        plan.join(means, plan["source"].eqNullSafe(means["_s"]), "left").drop("_s")
        .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "mix-rates",
    )
    whole, key = draw(F.col)
    keyed = of_source(narrow, plan).select(
        F.col(s).alias("source"), F.col(n).alias("size"), key.alias("key"), whole.alias("whole"), "target"
    )
    bucket = F.floor(F.col("key") * KEY_BUCKETS)
    filled = keyed.groupBy("source", bucket.alias("bucket")).agg(
        F.sum(F.when(F.col("key").isNotNull(), F.col("size"))).alias("sampled"),
        F.sum(F.col("whole") * F.col("size")).alias("certain"), F.first("target").alias("target"),
    )
    of_one = Window.partitionBy("source")
    rest = F.col("target") - F.sum("certain").over(of_one)
    before = F.coalesce(F.sum("sampled").over(of_one.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = saved(
        filled.withColumns({"rest": rest, "before": before}).where(F.col("bucket").isNotNull() & (F.col("before") < F.col("rest")))
        .groupBy("source").agg(F.max_by(F.struct("bucket", "before", "rest"), "bucket").alias("last")),
        "mix-buckets",
    )
    # A document belongs to the sample if the target fills up beyond its middle.
    right = small_or_shuffled(filled.withColumnRenamed("source", "_s"))
    edge = keyed.join(right, keyed["source"].eqNullSafe(right["_s"]) & (bucket == F.col("last.bucket")))
    running = F.sum("size").over(
        Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cuts = (
        edge.withColumn("middle", F.col("last.before") + running - F.col("size") / 2)
        .where(F.col("middle") <= F.col("last.rest")).groupBy("source").agg(F.max("key").alias("cut"))
    )
    below = (F.col("last.bucket") / KEY_BUCKETS).alias("floor")  # all earlier buckets are taken whole
    cuts = filled.select(F.col("source").alias("_f"), below).join(
        cuts, F.col("_f").eqNullSafe(F.col("source")), "left"
    ).select("_f", "floor", "cut")
    plan = saved(plan.join(cuts, plan["source"].eqNullSafe(cuts["_f"]), "left").drop("_f"), "mix-plan")

    result, own = unused_name(keep, "mix"), unused_name([*keep, n, s, u], "mix_plan")
    of = lambda name: F.col(own)[name]
    whole, key = draw(of)
    sampled = F.coalesce((key <= of("cut")) | (key < of("floor")), F.lit(False)).cast("int")
    right = small_or_shuffled(plan).select(F.struct(*plan.columns).alias(own))
    return sized.join(right, sized[s].eqNullSafe(of("source")), "left").select(
        *keep,
        F.struct(
            F.col(n).alias("size"), of("source_size").alias("source_size"), of("target").alias("target"),
            F.when(F.col(n) > 0, whole + sampled).otherwise(0).cast("int").alias("copies"),
        ).alias(result),
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    docs = read_table(spark, base_dir, "documents")
    m = mix(docs, word_count(F.col("text")), ["doc_id"], keep=["doc_id"])
    return m.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` as mixed: a row for each copy that the mix takes of a document."""
    m = mix(docs, word_count(F.col("text")), ["doc_id"])
    copies = m[m.columns[-1]]["copies"]
    return m.where(copies > 0).withColumn(m.columns[-1], F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)
