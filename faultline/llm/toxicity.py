"""Toxicity scores learned with weak supervision.

Many weak voters look at a text: one for every word of an insult lexicon, one for every
word or word stem that labelled toxic texts use conspicuously often, and a few patterns. A generative label
model works out from how often voters speak up together, on all documents, how
accurate each is and which of them merely repeat each other. Its posteriors label a
sample of documents, from which a linear classifier over all words and stems learns. A final
one-dimensional fit to labelled documents puts the classifier's margin on a probability scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import saved, small_or_shuffled
from faultline.sources.tables import read_table

# Insults and abusive words, by language.
LEXICON = (
    "idiot idiots moron morons stupid dumb fool imbecile loser losers clown scum trash garbage pathetic worthless disgusting "
    "jerk creep liar coward pig rat vermin filth freak bastard bitch asshole crap shit fuck fucking retard ugly useless hate kill "
    "dummkopf trottel vollidiot abschaum arschloch dreck "
    "imbécile crétin connard ordure salaud débile "
    "imbécil estúpido basura idiota cabrón asqueroso"
).split()

# Documents that the classifier learns from, and labelled ones that set its scale.
TRAINING_DOCUMENTS = 20_000
# Labelled documents in which further toxic words are looked for.
LABELLED_DOCUMENTS = 6_000
# How surprising a word's share among their toxic texts must be (likelihood-ratio statistic), and how many
# such words vote: more of them repeat each other, which the label model takes for agreement.
FOUND_SURPRISE = 25.0
FOUND_TERMS = 100
# Lengths of the word beginnings that count as terms of their own.
STEM_LETTERS = (4, 5)
VOCABULARY = 1 << 16
LABEL_MODEL_ROUNDS = 5
THRESHOLD = 0.7
DEFAULT_BALANCE = 0.05


def held_out(ident: Column) -> Column:
    """Every third document by a checksum of its id never lends its label to training."""
    return F.pmod(F.crc32(F.coalesce(ident.cast("string"), F.lit(""))), F.lit(3)) == 1


def terms(text: Column) -> Column:
    """The different words of a text (lower-case runs of letters), and the beginnings of longer
    words, marked with ``~``, which inflected and compound words share."""
    marked = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("~"), F.lit(" "))
    # From the longest on, as every pattern also meets the beginnings put in before it.
    for letters in sorted(STEM_LETTERS, reverse=True):
        marked = F.regexp_replace(marked, rf"(\p{{L}}{{{letters}}})(\p{{L}}+)", "$1~ $1$2")
    return F.array_distinct(F.split(marked, r"[^\p{L}~]+"))


def votes(text: Column, words: Column, lexicon: list[str]) -> Column:
    """Names of the voters that call a text toxic: lexicon words in it, and patterns around them."""
    found = F.array_intersect(words, F.array(*map(F.lit, lexicon)))
    any_word = "|".join(LEXICON)
    patterns = {
        "<several>": F.size(found) >= 3,
        "<exclaimed>": text.rlike(rf"(?i)\b(?:{any_word})\s*[!?]"),
        "<addressed>": text.rlike(rf"(?i)\b(?:you|your|du|tu|vous|usted)\s+(?:\S+\s+){{0,2}}(?:{any_word})\b"),
    }
    named = F.filter(F.array(*(F.when(c, name) for name, c in patterns.items())), lambda x: x.isNotNull())
    return F.when(F.size(found) > 0, F.concat(found, named)).otherwise(F.array().cast("array<string>"))


@dataclass
class LabelModel:
    """Log odds of a toxic text: ``base`` when no voter speaks, plus ``weights`` of those that do."""

    base: float
    weights: dict[str, float]

    def posterior(self, spoken: Column) -> Column:
        table = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair)) if self.weights else None
        sum_of = (lambda s, v: s + F.coalesce(table[v], F.lit(0.0))) if table is not None else (lambda s, v: s)
        return 1 / (1 + F.exp(-F.aggregate(spoken, F.lit(self.base), sum_of)))


def fit_label_model(spoken: DataFrame, balance: float) -> LabelModel:
    """Estimate how often each voter speaks on toxic and on clean texts.

    ``spoken`` has ``votes`` and ``toxic``, NULL where no label is known. Expectation and
    maximisation alternate: score all texts with the current voters, then count anew how often each
    voter spoke in either class; known labels stay as they are. Voters that speak together more
    often than their classes explain are dependent and split their weight. The driver sees
    one row for each voter, and once for each two."""
    n = spoken.count()
    pairs = spoken.select("votes", F.explode("votes").alias("a")).select("a", F.explode("votes").alias("b"))
    together = {(r.a, r.b): r.n for r in pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted({a for a, _ in together})
    prior = math.log(balance / (1 - balance))
    model = LabelModel(prior, dict.fromkeys(names, 3.0 - prior))
    if not names:
        return model
    at = {v: i for i, v in enumerate(names)}
    both = np.zeros((len(names), len(names)))
    for (a, b), count in together.items():
        both[at[a], at[b]] = count
    share = np.ones(len(names))
    for _ in range(LABEL_MODEL_ROUNDS):
        p = F.coalesce(F.col("toxic").cast("double"), model.posterior(F.col("votes")))
        weighed = spoken.select("votes", p.alias("p"))
        mass = weighed.agg(F.sum("p")).first()[0]
        spoke = dict(weighed.select(F.explode("votes").alias("v"), "p").groupBy("v").agg(F.sum("p")).collect())
        heard = np.array([spoke[v] for v in names])
        toxic = (heard + 0.1) / (mass + 1)
        clean = (both.diagonal() - heard + 0.1) / (n - mass + 1)
        explained = mass * np.outer(toxic, toxic) + (n - mass) * np.outer(clean, clean)
        alone = np.sqrt(both.diagonal())
        left_over = np.maximum(both - explained, 0) / np.outer(alone, alone)
        np.fill_diagonal(left_over, 0)
        share = 1 / (1 + np.where(left_over > 0.1, left_over, 0).sum(axis=1))
        silent, loud = np.log((1 - toxic) / (1 - clean)) * share, np.log(toxic / clean) * share
        rate = min(max(mass / n, 1e-4), 0.9)
        model = LabelModel(float(math.log(rate / (1 - rate)) + silent.sum()), {v: float(loud[i] - silent[i]) for v, i in at.items()})
    return model


def found_terms(labelled: DataFrame) -> list[str]:
    """Words and stems that toxic documents use conspicuously often, most surprising first.

    ``labelled`` has ``words`` and ``toxic``, and few enough rows for the statistic to mean the same in every corpus."""
    n, k = labelled.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if not 0 < k < n:
        return []
    share = k / n
    toxic, total = F.col("k"), F.col("n")
    surprise = 2 * (
        toxic * F.log(toxic / (total * share))
        + F.when(total > toxic, (total - toxic) * F.log((total - toxic) / (total * (1 - share)))).otherwise(0.0)
    )
    counted = labelled.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("k")
    )
    top = counted.where((toxic > total * share) & (F.length("word") > 2) & (surprise > FOUND_SURPRISE)).orderBy(surprise.desc(), "word")
    return [r.word for r in top.limit(FOUND_TERMS).collect()]


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``labels`` has doc_id and toxic (0 or 1). Only labels of documents that are not held out are
    looked at, and a score depends on nothing but the text. NULL and empty texts get the score
    of a text without any telling word."""
    words = terms(F.col("text"))
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    known = small_or_shuffled(saved(known, "toxicity-labels"))
    part = min(1.0, LABELLED_DOCUMENTS / max(known.count(), 1))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    labelled = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("toxic", words.alias("words"))
    lexicon = list(dict.fromkeys([*LEXICON, *found_terms(labelled)]))

    texts = docs.select("doc_id", "text", words.alias("terms"))
    spoken = texts.select("doc_id", votes(F.col("text"), F.col("terms"), lexicon).alias("votes"))
    spoken = saved(spoken.join(known, "doc_id", "left").select("votes", "toxic"), "votes")
    n = spoken.count()
    n_known, n_toxic = known.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    balance = min(max(n_toxic / n_known, 0.01), 0.5) if n_known else DEFAULT_BALANCE
    model = fit_label_model(spoken, balance)

    part = min(1.0, TRAINING_DOCUMENTS / max(n, 1))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(part * 1_000_000)
    posterior = model.posterior(votes(F.col("text"), F.col("terms"), lexicon))
    sample = texts.where(drawn & ~held_out(F.col("doc_id"))).select("doc_id", "terms", posterior.alias("posterior"))
    weights, base = fit_terms(saved(sample, "toxicity-sample"), known)

    margin = LabelModel(base, weights).posterior(F.array_intersect(terms(F.col("text")), F.array(*map(F.lit, weights)).cast("array<string>")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), margin.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_terms(sample: DataFrame, known: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of the telling terms and the base log odds, learned from a bounded ``sample``
    (doc_id, terms, posterior) and put on the scale of the labels in ``known``."""
    if sample.isEmpty():
        return {}, math.log(DEFAULT_BALANCE / (1 - DEFAULT_BALANCE))
    counter = CountVectorizer(inputCol="terms", outputCol="vector", binary=True, vocabSize=VOCABULARY, minDF=2.0).fit(sample)
    vectors = saved(counter.transform(sample).select("doc_id", "vector", "posterior"), "toxicity-vectors")
    sides = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight")),
    )
    soft = vectors.select("vector", F.explode(sides).alias("s")).select("vector", "s.label", F.greatest("s.weight", F.lit(1e-6)).alias("weight"))
    linear = LogisticRegression(
        featuresCol="vector", weightCol="weight", regParam=3e-4, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(soft)
    coefficients = linear.coefficients.toArray()
    scale, shift = 1.0, 0.0
    raw = vector_to_array("rawPrediction").getItem(1)
    margins = linear.transform(vectors).select("doc_id", raw.alias("m")).join(known, "doc_id").collect()  # within the sample
    if 0 < sum(r.toxic for r in margins) < len(margins):
        scale, shift = fit_scale(np.array([r.m for r in margins]), np.array([r.toxic for r in margins], float))
    telling = {counter.vocabulary[i]: float(coefficients[i] * scale) for i in np.flatnonzero(np.abs(coefficients) > 1e-3)}
    return telling, float(linear.intercept * scale + shift)


def fit_scale(margins: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and shift that turn margins into log odds of the labels (Newton's method, slope kept positive)."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty * (w - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), gradient)
        w -= step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 0.05), float(w[1])


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
