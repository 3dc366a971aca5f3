"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

All words form a trie, and every word looks for its neighbours in it. A state says which word is
looking, how far it has got, at which node it stands and how many edits it has spent. Level by level,
the states are joined with the edges that leave their nodes, and a state that reaches
another word's end with one edit spent has found a neighbour.

An edge carries all characters up to the next node with several edges, so there are as many levels as
forks on the way to a word, however long words are. Edits need trying at forks only. A second trie holds the
words backwards: whatever the edit, half of a word at least lies before it in one of the tries, so
edits are only tried in the second half of a word, where few edges leave a node.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import saved
from faultline.sources.tables import read_table

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's correct form is at least so many times as frequent.
MORE_FREQUENT = 2


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text in order; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTER_RUN), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters stay as they are."""
    by_letter = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(by_letter)


def _from(text: Column, start: Column, length: Column | None = None) -> Column:
    """``text`` from the 0-based place ``start`` on, ``length`` characters or all of them."""
    return F.substr(text, start + 1, F.length(text) if length is None else length)


def _common_prefix(a: Column, b: Column) -> Column:
    """How many characters two different strings have in common at the beginning.

    Tries ever smaller powers of two for what can still be added."""
    powers = F.sequence(F.floor(F.log2(F.length(a) + 1)).cast("int"), F.lit(0), F.lit(-1))

    def longer(done: Column, power: Column) -> Column:
        more = done + F.pow(F.lit(2), power).cast("int")
        return F.when(F.substr(a, F.lit(1), more) == F.substr(b, F.lit(1), more), more).otherwise(done)

    return F.aggregate(powers, F.lit(0), longer)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, with its count ``n``) that are one edit apart.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions. The empty word has no neighbours."""
    words = words.where(F.length("word") > 0)
    half = F.floor(F.length("word") / 2).cast("int")
    # free: edits are tried from this place on
    forwards = words.select(F.lit(False).alias("backwards"), "word", "n", half.alias("free"))
    backwards = words.select(F.lit(True).alias("backwards"), F.reverse("word").alias("word"), "n", (F.length("word") - half).alias("free"))
    states = saved(
        forwards.unionByName(backwards).select("backwards", "word", "n", "free", F.lit("").alias("node"), F.lit(0).alias("position"), F.lit(0).alias("edits")),
        "trie-states",
    )
    word, position, label, branch = F.col("word"), F.col("position"), F.col("label"), F.col("branch")
    found = None
    while not states.isEmpty():
        # The words that stand at a node make up its edges. A word that ends there has the branch "".
        standing = states.where("edits = 0").withColumn("next", _from(word, position, F.lit(1)))
        edges = (
            standing.groupBy("backwards", "node", F.col("next").alias("branch"))
            .agg(F.min("word").alias("first"), F.max("word").alias("last"), F.max("n").alias("near_n"))
            .withColumn("leaf", F.col("first") == F.col("last"))
            .withColumn("end", F.when(F.col("leaf"), F.length("first")).otherwise(_common_prefix(F.col("first"), F.col("last"))))
            .withColumn("label", _from(F.col("first"), F.length("node"), F.col("end") - F.length("node")))
            .select("backwards", "node", "branch", "label", "leaf", "near_n")
        )
        trying = standing.where((position >= F.col("free")) & (F.col("next") != ""))
        # The word has a character more than its neighbour, which therefore takes another edge.
        skipped = trying.where(F.col("next") != _from(word, position + 1, F.lit(1))).withColumns(
            {"position": position + 1, "edits": F.lit(1)}
        )
        walking = states.unionByName(skipped.drop("next")).withColumn("branch", _from(word, position, F.lit(1)))
        walked = walking.join(edges, ["backwards", "node", "branch"]).where(_from(word, position, F.length(label)) == label)
        # Of two words that differ in one character, that with the smaller one looks for the other.
        replaced = trying.join(edges, ["backwards", "node"]).where(
            (branch > F.col("next")) & (_from(word, position + 1, F.length(label) - 1) == _from(label, F.lit(1)))
        ).withColumn("edits", F.lit(1))
        moved = walked.unionByName(replaced.drop("next")).withColumns(
            {"node": F.concat("node", "label"), "position": position + F.length(label)}
        )
        arrived = F.col("leaf") & (F.col("edits") == 1) & (position == F.length(word))
        moved = saved(moved.where(~F.col("leaf") | arrived).drop("branch", "label"), "trie-states")
        hits = moved.where("leaf").select("backwards", "word", "n", F.col("node").alias("near"), "near_n")
        found = hits if found is None else found.unionByName(hits)
        states = moved.where("NOT leaf").drop("leaf", "near_n")
    if found is None:  # there are no words
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    read = lambda c: F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    found = found.select(read("word"), "n", read("near"), "near_n")
    return found.unionByName(
        found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    ).distinct().drop("n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that is reached from it. Each round doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onwards = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(steps.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        steps = longer.select("word", "root")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """The likely correct form of every word that occurs often enough.

    ``occurrences`` has a column ``word`` and a row each time that a word occurs. A-Z count as a-z. Words
    are those of at least ``LEAST_LETTERS`` characters and ``LEAST_COUNT`` occurrences. Returns ``word``; ``form``, its most
    frequent neighbour (see ``near_words``), the smallest of equally frequent ones, if that is ``MORE_FREQUENT`` times
    as frequent, else NULL; ``root``, the end of the chain of forms; the counts ``n`` and ``form_n``; and how many
    neighbours it has, ``n_near``. NULL words are left out, and an empty table gives an empty one."""
    raw = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # The length is an aggregate, so that Spark does not test it on every occurrence.
    counts = raw.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n"), F.max(F.length("word")).alias("letters"))
    words = saved(counts.where((F.col("letters") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)).drop("letters"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("form")))
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(around, "word", "left")
    form_n = -F.col("best.rarity")
    known = form_n >= MORE_FREQUENT * F.col("n")
    forms = saved(
        joined.select(
            "word", F.when(known, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(known, form_n).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    texts = read_table(spark, base_dir, "documents")
    return spelling_variants(texts.select(F.explode(letter_runs(F.col("text"))).alias("word")))
