"""Small invented document tables with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fp string, measures int"


def invented_text(seed: int, words: int) -> str:
    """Made-up prose for tests; lines and capitals come and go."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice("abcdeéßlnorst") for _ in range(rng.randint(1, 7))) for _ in range(max(1, words // 2))]
    out = []
    for i in range(words):
        out.append(rng.choice(parts).title() if rng.random() < 0.1 else rng.choice(parts))
        out.append("\n" if rng.random() < 0.08 else " ")
    return "".join(out)


def odd_documents(spark, n: int = 60):
    """Documents with NULLs in every column, blank, very long, equal and repeated texts, repeated
    rows, and extra columns whose names clash with those the operators use."""
    rows = [(i, invented_text(i, 5 + 7 * (i % 23)), "en" if i % 3 else "de", f"s{i % 4}") for i in range(n)]
    rows += [(n + i, rows[3][1], "en", "s0") for i in range(5)]
    rows += [
        (n + 10, None, "en", "s1"), (n + 11, "", None, None), (n + 12, " \t\n ", "fr", "s2"), (n + 13, "one", "en", "s2"),
        (None, rows[5][1], None, "s3"), (None, None, None, None), (n + 14, "a b c " * 4000, "de", "s1"),
        (n + 15, "x y   z\x1cw 🙂🙂 $#*", "en", "S1"), (n + 16, "Same line\nSame line\n\nsame line", "en", "s1"),
    ]
    rows += [rows[7], rows[7]]
    return spark.createDataFrame([(i, t, lang, s, None, "x", None, 1) for i, t, lang, s in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def written(df, folder: str, name: str):
    """Store a table where the jobs look for it."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return df
