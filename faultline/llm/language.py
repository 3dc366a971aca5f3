"""The language of web pages, from text and everything that surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely the page's letters are in
each language, the language its markup declares, the last part of its address, and which
languages its host uses elsewhere. Letter statistics come from all documents of known
language. The others are counted over all pages, weighted by what the text says, so no page
needs a label; a host with few pages borrows from its domain, and that from all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import saved, small_or_shuffled
from faultline.sources.tables import read_table

# Letter triples are counted in this many buckets.
TRIPLE_BUCKETS = 1 << 16
# Neighbouring triples say much the same, so each counts as part of a witness.
TEXT_WEIGHT = 0.3
# Pages' worth of belief that a host borrows from its domain, and a domain from all pages.
BORROWED = 5.0
# Languages told apart: those with the most documents.
MOST_LANGUAGES = 200


def triples(text: str) -> np.ndarray:
    """Bucket of every three letters in a row; anything between letters counts as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    letter = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xDF) & (codes != 0xF7) & ((codes < 0x2000) | (codes > 0x303F)) & (codes < 0x1F000))
    codes = np.where(letter, codes, np.uint64(32))
    codes = codes[np.r_[True, letter[1:] | letter[:-1]]]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) % TRIPLE_BUCKETS


def letter_statistics(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and the log share of each triple in them, over all documents."""
    counted = docs.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = sorted(r.lang for r in counted.limit(MOST_LANGUAGES).collect())
    at = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(at), TRIPLE_BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if text and lang in at:
                    totals[at[lang]] += np.bincount(triples(text), minlength=TRIPLE_BUCKETS)
        lang, triple = np.nonzero(totals)
        yield pd.DataFrame({"lang": lang, "triple": triple, "n": totals[lang, triple]})

    sums = docs.select("text", "lang").mapInPandas(count, "lang int, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    table = np.full((len(languages), TRIPLE_BUCKETS), 0.5)
    found = sums.toPandas()  # at most a row for each language and bucket
    table[found["lang"], found["triple"]] += found["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, tags and entities."""
    hidden = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
    return F.regexp_replace(F.regexp_replace(html, hidden, " "), r"<[^>]*>|&#?\w+;", " ")


def text_evidence(text: Column, log_shares: np.ndarray) -> Column:
    """Log likelihood of each text in each language, relative to the likeliest; all 0 without letters."""
    table = np.ascontiguousarray(log_shares.T)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            total = TEXT_WEIGHT * table[triples(text or "")].sum(axis=0)
            out.append(total - total.max())
        return pd.Series(out)

    return likelihoods(text)


def _normal(log_weights: Column) -> Column:
    """Shares that add up to 1 from log weights."""
    top = F.array_max(log_weights)
    raised = F.transform(log_weights, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda s, x: s + x)
    return F.transform(raised, lambda x: x / total)


def fuse(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``lang`` and its ``probability`` for every row of ``pages`` (page_id, url, html), with what text
    alone says (``text_lang``) and what the markup declares (``declared``).

    ``docs`` (text, lang) teaches the languages; without any, ``lang`` is NULL. NULL or empty pages are
    judged by their host, declaration and address alone."""
    languages, log_shares = letter_statistics(docs)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    facts = pages.select(
        "page_id", F.coalesce(declared, F.lit("")).alias("declared"), F.coalesce(host, F.lit("")).alias("host"), visible_text(F.col("html")).alias("text")
    )
    if not languages:
        return facts.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"), "declared")
    facts = facts.select(
        "page_id", "declared", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"),
        text_evidence(F.col("text"), log_shares).alias("said"),
    )
    facts = saved(facts.withColumn("belief", _normal(F.col("said"))), "language-evidence")
    k = len(languages)
    sums = lambda: F.array(*(F.sum(F.col("belief")[i]) for i in range(k)))
    overall = facts.agg(*(F.sum(F.col("belief")[i]) for i in range(k))).first()
    overall = np.array([x or 0.0 for x in overall]) + 1
    overall = overall / overall.sum()
    everywhere = F.array(*(F.lit(float(x)) for x in overall))

    def counts(name: str) -> DataFrame:
        table = saved(facts.groupBy(F.col(name).alias(f"of_{name}")).agg(sums().alias(f"{name}_sums")), f"language-{name}")
        return small_or_shuffled(table)

    joined = facts
    for name in ("host", "domain", "suffix", "declared"):
        joined = joined.join(counts(name), F.col(name) == F.col(f"of_{name}"), "left")
    # A page's own belief is taken out of every count, so that it doesn't confirm itself.
    own = lambda i: F.col("belief")[i]
    rest = lambda name, i: F.greatest(F.col(f"{name}_sums")[i] - own(i), F.lit(0.0))
    total = lambda name: F.greatest(F.aggregate(F.col(f"{name}_sums"), F.lit(0.0), lambda s, x: s + x) - 1, F.lit(0.0))
    of_all = lambda i: everywhere[i]
    smoothed = lambda name, i, below: (rest(name, i) + BORROWED * below) / (total(name) + BORROWED)
    prior = lambda i: smoothed("host", i, smoothed("domain", i, of_all(i)))
    # What a suffix or declaration adds: how much commoner a language is with it than overall.
    lift = lambda name, i: F.log(smoothed(name, i, of_all(i)) / of_all(i))
    weighed = F.array(*(
        F.col("said")[i] + F.log(prior(i)) + lift("suffix", i) + F.when(F.col("declared") != "", lift("declared", i)).otherwise(0.0)
        for i in range(k)
    ))
    names = F.array(*map(F.lit, languages))
    likeliest = lambda a: names[F.array_position(a, F.array_max(a)).cast("int") - 1]
    return joined.select("page_id", "declared", "belief", _normal(weighed).alias("shares")).select(
        "page_id", likeliest(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability"), likeliest(F.col("belief")).alias("text_lang"), "declared"
    )


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page."""
    return fuse(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "documents"))
