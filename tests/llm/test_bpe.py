import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faultline.llm import bpe
from tests.llm.rows import no_documents, odd_documents, written


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def test_encodes_like_the_library(spark, scratch, library):
    docs = written(odd_documents(spark), scratch, "documents").collect()
    expected = []
    for r in docs:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected.append((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)))
    found = bpe.encoded_documents(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_texts_are_encoded_once(spark, scratch, capsys):
    written(odd_documents(spark), scratch, "documents")
    bpe.encoded_documents(spark, scratch).explain()
    step = re.findall(r"ArrowEvalPython \[(.*?)\], \[", capsys.readouterr().out)
    assert len(step) == 1 and step[0].count("(text#") == 1


def test_mixed_characters(library):
    rng = random.Random(2)
    pieces = [*"aAbtheInG's 'reİßΣ́eé 　\xa0\x85\x1c\x1f​﻿12²!?$#\n\t\x0b漢字🙂👍🏽", "<|endoftext|>", "the", "ing"]
    words = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    found = words.encode(pa.array(texts))
    for text, ids, decoded in zip(texts, found.to_pylist(), words.decode(found).to_pylist()):
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_leftmost_of_equal_ranks():
    merges = bpe.Merges([(1, 1), (2, 2), (2, 1)], [2, 3, 4])
    rows = np.array([[1] * 7, [1] + [-1] * 6, [5, 1, 5, -1, -1, -1, -1], [2, 1, 1, -1, -1, -1, -1]], np.int32)
    assert [[t for t in r if t >= 0] for r in bpe.merge_words(rows, merges).tolist()] == [[3, 4], [1], [5, 1, 5], [3]]


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert bpe.encoded_documents(spark, scratch).count() == 0
