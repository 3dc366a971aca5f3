import random

from faultline.llm import language
from tests.llm.rows import no_documents, written

WORDS = {  # enough common words to tell three languages apart
    "en": "the of and to in that was with for this have from they which would there their what about people",
    "de": "der die und das nicht mit sich auf für eine werden aus auch nach über einen noch schon zwischen müssen",
    "fr": "le la les des et une dans pour que qui sur avec plus sont être cette mais nous leur très où même",
}
PAGES = "page_id long, url string, html string, host string, lang int"


def text(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(words))


def documents(spark):
    rows = [(i, text(lang, 60, i), lang, "s", 1, None, None, 1) for lang in WORDS for i in range(60)]
    return spark.createDataFrame([*rows, (1, None, "de", None, 1, None, None, 1), (2, "?", None, None, 1, None, None, 1)], no_documents(spark).schema)


def test_held_out_pages(spark, scratch):
    rows, truth = [], {}
    for i in range(240):
        lang = "en de fr".split()[i % 3]
        declared = "en" if i % 5 == 0 else lang  # some templates always say English
        body = text(lang, 40 if i % 4 else 1, 1000 + i)
        html = f"<html lang='{declared}'><style>the the the</style><!-- und und --><p>{body}</p></html>"
        rows.append((i, f"https://www.{lang}-site{i % 6}.example.org/x/{i}", html, "h", 1))
        truth[i] = lang
    written(documents(spark), scratch, "documents")
    written(spark.createDataFrame(rows, PAGES), scratch, "pages")
    found = language.page_languages(spark, scratch).collect()
    assert len(found) == 240 and all(0 < r.probability <= 1 + 1e-9 for r in found)
    assert sum(r.lang == truth[r.page_id] for r in found) >= 235
    # A page whose own text says little follows its host.
    assert sum(r.text_lang == truth[r.page_id] for r in found) <= sum(r.lang == truth[r.page_id] for r in found)


def test_odd_pages(spark, scratch):
    rows = [(1, None, None), (None, "", ""), (2, "not an address", "<html lang=>"), (3, "http://[::1]/", "<p>" + text("de", 30000, 1)), (3, "http://[::1]/", "<p>und")]
    written(documents(spark), scratch, "documents")
    written(spark.createDataFrame([(*r, None, None) for r in rows], PAGES), scratch, "pages")
    found = language.page_languages(spark, scratch).collect()
    assert len(found) == 5 and all(r.lang in WORDS for r in found)
    assert {r.lang for r in found if r.page_id == 3} == {"de"}


def test_empty_tables(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    written(spark.createDataFrame([(1, "u", "<p>a", None, None)], PAGES), scratch, "pages")
    assert [r.lang for r in language.page_languages(spark, scratch).collect()] == [None]
    written(documents(spark), scratch, "documents")
    written(spark.createDataFrame([], PAGES), scratch, "pages")
    assert language.page_languages(spark, scratch).count() == 0
