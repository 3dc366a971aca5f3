"""Quality rules whose cutoffs carry a statistical guarantee.

Each document gets plain text measures. Fixed base rules reject texts that are
too short or that mostly repeat themselves. Further rules reject a document
when one of its shares (symbols, capitals, ...) exceeds a cutoff, and those
cutoffs are learned from labelled documents so that few good ones are lost:

* For every stratum, rule and candidate cutoff, count how many labelled good
  documents the cutoff would reject.
* The exact binomial test asks how likely so few rejections would be if the true
  rejection rate were above the allowed one. A cutoff is certified only when
  that probability is small enough.
* Stricter cutoffs reject more, so within one rule the tests form a fixed sequence
  from lenient to strict and need no correction; the error level is shared
  between all rules and strata (Bonferroni), and the allowed rate between the rules
  of a stratum, so the guarantee holds for all rules together.

All of it is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.common import SPACES, saved, small_or_shuffled, text_words, unused_name
from faultline.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Good documents of a stratum that the learned rules may reject, all rules together.
FALSE_REJECTION_RATE = 0.05
# Chance that any cutoff breaks its promise.
ERROR_LEVEL = 0.05
# Cutoffs are multiples of 1 / CUTOFF_STEPS.
CUTOFF_STEPS = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_loud")

# Each rule rejects documents whose share exceeds the stratum's cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "loud": ("n_loud", "word_chars"),  # capitals, exclamation and question marks
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# A window's hash and place share one long: the low bits hold the place.
_PLACE_BITS = 31


def _share(measures: Column, rule: str) -> Column:
    part, whole = (measures[c] for c in RULES[rule])
    return F.when(whole > 0, F.least(part / whole, F.lit(1.0))).otherwise(0.0)


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the struct column ``into`` with the ``MEASURES`` of each whole text.

    ``n_repeat_words`` counts the words covered by a three-word window that occurs at
    least twice. Texts in which some window repeats have their windows sorted by a
    shortened hash with the place in the low bits; those that meet a neighbour there are
    compared by full hash. NULL texts measure 0 throughout."""
    names = list(docs.columns)
    w, h, packed, near, ln = (unused_name(names, f"{into}_{x}") for x in ("words", "hashes", "packed", "near", "lines"))
    t, words, hashes = F.col(text), F.col(w), F.col(h)
    low = (1 << _PLACE_BITS) - 1
    n = F.size(words) - 2
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(words, 3, n), lambda ab, c: F.xxhash64(ab, c))
    no_longs = F.array().cast("array<bigint>")
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    count = lambda pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))
    place = lambda x: x.bitwiseAND(F.lit(low)).cast("int")

    def clashing(a: Column, key) -> Column:
        """Entries of a sorted array whose key equals that of a neighbour."""
        return F.filter(a, lambda x, i: (key(x) == key(F.get(a, i - 1))) | (key(x) == key(F.get(a, i + 1))))

    steps = docs.withColumn(w, text_words(t)).withColumn(h, F.when(n > 0, windows).otherwise(no_longs))
    steps = steps.withColumn(
        packed,
        F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(
                F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
            ),
        ).otherwise(no_longs),
    )
    steps = steps.withColumn(
        near,
        F.sort_array(
            F.transform(
                clashing(F.col(packed), lambda x: F.shiftright(x, _PLACE_BITS)),
                lambda x: F.struct(F.get(hashes, place(x)).alias("h"), place(x).alias("i")),
            )
        ),
    ).withColumn(ln, F.coalesce(lines, F.array().cast("array<string>")))
    starts = F.transform(clashing(F.col(near), lambda x: x["h"]), lambda x: x["i"])
    covered = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count("[#*$%&|<>]+"),
        "n_dup_lines": F.size(ln) - F.size(F.array_distinct(ln)),
        "n_repeat_words": F.size(F.array_distinct(covered)),
        "n_lines": F.size(ln),
        "n_loud": count(r"[\p{Lu}!?]+"),
    }
    fields = (F.coalesce(found[k], F.lit(0)).cast("long").alias(k) for k in MEASURES)
    return steps.withColumn(into, F.struct(*fields)).drop(w, h, packed, near, ln)


def base_failed(measures: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (measures["n_words"] < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"]
    )


def _log_gamma(x: Column) -> Column:
    """ln gamma(x) for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    shift = F.log(x)
    for i in range(1, 8):
        shift = shift + F.log(x + i)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), summed downwards from k until terms
    no longer count; 1 where k is above the mean, which no test here needs."""
    k, n = k.cast("double"), n.cast("double")
    top = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    )
    steps = F.least(k, F.ceil(10 * F.sqrt(n * rate)) + 60).cast("int")
    odds = (1 - rate) / rate
    total = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(0), steps - 1)).otherwise(F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"),
            (s["sum"] + s["term"] * (k - i) / (n - k + i + 1) * odds).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    return F.when(k > n * rate, 1.0).otherwise(F.least(F.exp(top) * total, F.lit(1.0)))


def certified_cutoffs(labelled: DataFrame) -> DataFrame:
    """One row per stratum, with its cutoffs by rule as the map ``cutoffs``.

    ``labelled`` has ``stratum``, ``good`` (boolean), ``text_hash`` and ``measures``. Documents
    that fail the base rules say nothing about the learned ones and are left out; equal
    texts count once, since copies are no independent evidence. Of the certified cutoffs
    of a rule, the one that rejects most bad documents net of good ones is taken. A rule
    without a certified and useful cutoff is missing from the map and rejects nothing."""
    m = F.col("measures")
    texts = (
        labelled.where(~base_failed(m))
        .groupBy("stratum", "text_hash")
        .agg(F.max("good").alias("good"), F.first("measures").alias("measures"))
    )
    shares = texts.select(
        "stratum", "good",
        F.explode(F.array(*(
            F.struct(F.lit(r).alias("rule"), F.ceil(_share(m, r) * CUTOFF_STEPS).cast("int").alias("step")) for r in RULES
        ))).alias("s"),
    )
    # A document in step s exceeds every cutoff below s / CUTOFF_STEPS.
    steps = shares.groupBy("stratum", F.col("s.rule").alias("rule"), F.col("s.step").alias("step")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("stratum", "rule")
    tested = steps.select(
        "stratum", "rule", (F.col("step") / CUTOFF_STEPS).alias("cutoff"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("caught"),
        F.sum("good").over(everything).alias("n_good"),
    ).where(F.col("caught") > F.col("lost"))
    strata = texts.agg(F.count_distinct(F.coalesce(F.col("stratum"), F.lit(""))).alias("n_strata"))
    p = binomial_tail(F.col("lost"), F.col("n_good"), FALSE_REJECTION_RATE / len(RULES))
    return (
        tested.join(F.broadcast(strata))  # one row
        .where(p <= ERROR_LEVEL / (len(RULES) * F.col("n_strata")))
        .groupBy("stratum", "rule")
        .agg(F.max_by("cutoff", F.struct(F.col("caught") - F.col("lost"), "cutoff")).alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))  # an entry per rule
    )


def judge(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measure and judge every document of ``docs`` (doc_id, text, lang).

    Returns the columns ``keep`` (all by default) with the structs ``measures`` and
    ``verdict`` (base_failed, kept); where ``docs`` has columns of these names, the new ones
    get trailing underscores and come last. ``labels`` has doc_id and quality (1: good);
    the language is the stratum, NULL a stratum of its own. Repeated rows are judged
    alike, and an id with several labels counts as good if any of them says so."""
    keep = list(docs.columns if keep is None else keep)
    taken = {*docs.columns}
    m, h, s, i = (unused_name(taken, x) for x in ("measures", "text_hash", "stratum", "label_id"))
    inputs = [c for c in docs.columns if c in {*keep, "text"}]
    measured = measure(
        docs.select(*inputs, F.col("lang").alias(s), F.col("doc_id").alias(i), F.xxhash64("text").alias(h)), into=m
    )
    measured = saved(measured.select(*keep, m, h, s, i), "quality")
    good = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    labelled = measured.select(
        F.col(i).alias("doc_id"), F.col(s).alias("stratum"), F.col(h).alias("text_hash"), F.col(m).alias("measures")
    ).join(good, "doc_id")
    v, c, k = (unused_name({*taken, m}, x) for x in ("verdict", "cutoffs", "cutoff_stratum"))
    cutoffs = small_or_shuffled(
        saved(certified_cutoffs(labelled).select(F.col("stratum").alias(k), F.col("cutoffs").alias(c)), "cutoffs")
    )
    exceeded = F.lit(False)
    for rule in RULES:
        exceeded = exceeded | F.coalesce(_share(F.col(m), rule) > F.col(c)[rule], F.lit(False))
    failed = base_failed(F.col(m))
    return measured.join(cutoffs, F.col(s).eqNullSafe(F.col(k)), "left").select(
        *keep, m, F.struct(failed.alias("base_failed"), (~failed & ~exceeded).alias("kept")).alias(v)
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), ["doc_id"])
    measures, verdict = (judged[c] for c in judged.columns[-2:])
    return judged.select(
        "doc_id", *(measures[c].alias(c) for c in MEASURES[:5]), verdict["base_failed"].alias("base_failed"),
        verdict["kept"].alias("kept"), *(measures[c].alias(c) for c in MEASURES[5:]),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass every quality rule, with their own columns."""
    judged = judge(docs, read_table(spark, base_dir, "labels"))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)
