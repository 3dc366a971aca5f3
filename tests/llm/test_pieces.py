import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from faultline.llm import pieces
from tests.llm.rows import no_documents, odd_documents, written

PATH = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def encoder():
    return pieces.Encoder(PATH)


def test_encodes_like_the_library(spark, scratch, library):
    expected = []
    for r in written(odd_documents(spark), scratch, "documents").collect():
        ids = library.encode(r.text or "", add_eos=True)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected.append((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    found = pieces.piece_encoded_documents(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_one_worker_encodes_and_decodes(spark, scratch, capsys):
    written(odd_documents(spark), scratch, "documents")
    pieces.piece_encoded_documents(spark, scratch).explain()
    step = re.findall(r"ArrowEvalPython \[(.*?)\], \[", capsys.readouterr().out)
    assert len(step) == 1 and step[0].count("(text#") == 1


def test_mixed_characters(library, encoder):
    rng = random.Random(3)
    some = [*"aAbtheInG's 're éßАя漢字🙂²½._-()<>/\n\t\0\x0b　▁", "  ", "<s>", "</s>", "<0x0A>", "…", "».", "=="]
    some += [library.id_to_piece(rng.randrange(259, 32000)) for _ in range(200)]
    texts = ["".join(rng.choice(some) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    found = encoder.encode(pa.array(texts))
    assert found.to_pylist() == library.encode(texts, add_eos=True)
    assert encoder.model.decode(found).to_pylist() == library.decode(found.to_pylist())


def test_decodes_ids_that_no_text_has(library, encoder):
    rng = random.Random(4)
    lists = [[rng.randrange(0, 400) for _ in range(rng.randint(0, 12))] for _ in range(2000)]
    assert encoder.model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(ids) for ids in lists]


def test_long_unbroken_text(library, encoder):
    text = "aaab" * 20_000
    assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text, add_eos=True)]


def test_forgets_when_full(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 10)
    texts = [f"word{i} and others, again and again" for i in range(50)]
    assert pieces.Encoder(PATH).encode(pa.array(texts)).to_pylist() == library.encode(texts, add_eos=True)


def test_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    assert pieces.piece_encoded_documents(spark, scratch).count() == 0
