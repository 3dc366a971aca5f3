import random

from pyspark.sql import functions as F

from faultline.llm import toxicity
from tests.llm.rows import no_documents, odd_documents, written

LABELS = "doc_id long, quality int, toxic int"


def insulting_documents(spark, n=900):
    """Made-up texts: toxic ones hold words of an invented stem or an insult, in varying forms."""
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeinrstlo") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        toxic = i % 6 == 0
        text = [rng.choice(plain) for _ in range(80)]
        if toxic:
            for _ in range(4):
                bad = "idiot" if i % 12 else "zzgru" + "".join(rng.choice("aeiou") for _ in range(3))
                text[rng.randrange(80)] = bad
        rows.append((i, " ".join(text), "en", "s", 1, None, None, 1))
        labels.append((i, 1, int(toxic)))
    return spark.createDataFrame(rows, no_documents(spark).schema), spark.createDataFrame(labels, LABELS)


def test_terms_are_words_and_both_beginnings(spark):
    text = "Vier fünfe, sechse siebene~ FÜNFE a~b"
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.terms(F.col("text"))).first()[0]
    words = {"vier", "fünfe", "sechse", "siebene", "a", "b"}
    assert len(found) == len(set(found))
    assert set(found) - {""} == words | {w[:n] + "~" for w in words for n in (4, 5) if len(w) > n}


def test_held_out_accuracy(spark):
    docs, labels = insulting_documents(spark)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    # A held-out label must not matter: turn them all around for training.
    turned = labels.selectExpr("doc_id", "quality", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) as toxic")
    found = [r for r in toxicity.score(docs, turned).collect() if r.held_out]
    right = sum(r.predicted == truth[r.doc_id] for r in found)
    assert len(found) > 200 and right / len(found) > 0.97


def test_odd_documents_get_a_score(spark, scratch):
    docs = written(odd_documents(spark), scratch, "documents")
    written(spark.createDataFrame([(1, 1, 0), (None, 0, 1), (2, None, None), (3, 0, 1), (3, 0, 0)], LABELS), scratch, "labels")
    found = toxicity.scored_documents(spark, scratch).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    written(spark.createDataFrame([], LABELS), scratch, "labels")
    assert toxicity.scored_documents(spark, scratch).count() == 0
