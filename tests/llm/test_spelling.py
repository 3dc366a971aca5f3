import random
from collections import Counter

from pyspark.sql import functions as F

from faultline.llm import spelling
from tests.llm.rows import no_documents, odd_documents, written


def one_edit(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return (shorter | replaced | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def expected(counts: Counter) -> dict[str, tuple]:
    """The same by trying every edit of every word."""
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet = "".join(set("".join(words)))
    near = {w: one_edit(w, alphabet) & words.keys() for w in words}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_every_edit_of_random_words(spark):
    rng = random.Random(5)
    counts = Counter()
    for _ in range(1500):  # few letters and common stems make crowded neighbourhoods
        word = rng.choice(["", "aba", "caba", "éabc", "bbbb"]) + "".join(rng.choice("abcéÉ") for _ in range(rng.randint(1, 7)))
        counts[word] += rng.choice([1, 3, 4, 8, 20, 60])
    counts |= Counter({"a" * k: 2 + k % 5 for k in range(3, 14)})  # forks all the way down
    counts |= Counter({"x" * 5000: 3, "x" * 4999: 9, "x" * 2500 + "y" + "x" * 2499: 40})
    rows = [(w, n) for w, n in counts.items()]
    occurrences = spark.createDataFrame(rows, "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    assert found(spelling.spelling_variants(occurrences)) == expected(counts)


def test_words_of_documents(spark, scratch):
    docs = written(odd_documents(spark), scratch, "documents").collect()
    letters = {*map(chr, range(65, 91)), *map(chr, range(97, 123)), *map(chr, range(0xC0, 0x100))}
    counts = Counter()
    for r in docs:
        runs = "".join(c if c in letters else " " for c in r.text or "").split()
        counts.update("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    assert found(spelling.document_spelling(spark, scratch)) == expected(counts)


def test_no_words(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert spelling.document_spelling(spark, scratch).count() == 0
    one = spark.createDataFrame([(None,), ("",), ("alone",), ("Alone",), ("ALONE",)], "word string")
    assert found(spelling.spelling_variants(one)) == {"alone": (None, "alone", 3, 0, None)}
