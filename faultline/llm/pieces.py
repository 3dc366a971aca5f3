"""SentencePiece encoding and decoding with a public model file.

The last token of a text's encoding depends on the text alone, so every prefix has one
last token. A table of them is filled from left to right: an automaton names the
tokens that end at a place, and the right one is the one that merging would leave standing
beside the last token of what comes before it. Read backwards from the end of the text, the
table gives the whole encoding. This takes time in proportion to the length of a text.

Texts are cut where no token of the model can reach across, mostly at spaces, and every Python
worker remembers the ids of the parts it meets.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.bpe import ids_and_texts, shipped
from faultline.llm.common import give_back_memory
from faultline.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LATIN = "A-Za-zÀ-ɏ"
# A worker forgets its parts of texts when they take so many bytes, and never keeps longer ones than this.
REMEMBERED_BYTES = 32_000_000
LONGEST_REMEMBERED = 100
# Pairs of neighbouring tokens whose test a worker remembers.
REMEMBERED_PAIRS = 200_000
# What Python needs for an entry beside its letters.
_ENTRY_BYTES = 200


class PieceFile:
    """The tokens of a model file, which is all that decoding needs.

    Supported are BPE models with byte fallback that leave texts as they are but for a space in front.
    Others are refused."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            data = file.read()
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(data)
        kinds, normal, trained = spec.SentencePiece, spec.normalizer_spec, spec.trainer_spec
        plain = not normal.precompiled_charsmap and normal.add_dummy_prefix and not normal.remove_extra_whitespaces and normal.escape_whitespaces
        if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix or not plain:
            raise ValueError(f"{path}: only BPE models with byte fallback and without normalisation are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError(f"{path}: models with user-defined or unused pieces are not supported")

        self.library = SentencePieceProcessor(model_proto=data)
        self.end = self.library.eos_id()
        self.names = [p.piece for p in spec.pieces]
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        written = [p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for i, p in enumerate(spec.pieces):
            if p.type in (kinds.CONTROL, kinds.UNKNOWN):
                written[i] = b"" if p.type == kinds.CONTROL else trained.unk_surface.encode()
        for b, i in enumerate(self.byte_ids):
            written[i] = bytes([b])
        self.written = pa.array(written, pa.binary())
        self.scores = {i: p.score for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids. Lists that no text encodes to are left to the library."""
        written = pa.ListArray.from_arrays(ids.offsets, self.written.take(ids.values))
        joined = pc.binary_join(written, b"").to_pylist()
        begins = pc.list_element(ids, 0) if pc.min(pc.list_value_length(ids)).as_py() else pa.nulls(len(ids), pa.int32())
        texts = []
        for row, (text, first) in enumerate(zip(joined, begins.to_pylist())):
            try:  # the first space is the one that encoding puts in front
                plain = text[1:].decode() if first is not None and self.names[first].startswith(SPACE) else None
            except UnicodeDecodeError:
                plain = None
            texts.append(self.library.decode(ids[row].as_py()) if plain is None else plain)
        return pa.array(texts, pa.string())


class PieceModel(PieceFile):
    """The merge rules of a model file, whose tokens must all be built from tokens of better score."""

    def __init__(self, path: str):
        import ahocorasick

        super().__init__(path)
        ids = {self.names[i]: i for i in self.scores}
        by_score = sorted((i for p, i in ids.items() if len(p) > 1), key=lambda i: -self.scores[i])
        # Single characters are there before any merge.
        self.rank = {i: -1 for i in ids.values()} | {i: r for r, i in enumerate(by_score)}
        self.joined = {
            (ids[p[:cut]], ids[p[cut:]]): self.rank[i] for p, i in ids.items() for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids
        }
        self.tokens = ahocorasick.Automaton()
        for p, i in ids.items():
            self.tokens.add_word(p, (len(p), i))
        self.tokens.make_automaton()
        self.tested: dict[tuple[int, int], bool] = {}
        # The two tokens that each token was merged from, found with the tokens of better score.
        self.halves: dict[int, tuple[int, int] | None] = {i: None for p, i in ids.items() if len(p) == 1}
        for i in by_score:
            self.tested.clear()  # the answers depend on the rank
            halves = self.ids(self.names[i], self.rank[i])
            if len(halves) != 2:
                raise ValueError(f"{path}: the piece {self.names[i]!r} is not merged from two pieces of better score")
            self.halves[i] = tuple(halves)
        self.tested.clear()
        self.parts = _parts_pattern(ids)

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether the merges before rank ``until`` leave ``left`` and ``right`` as they are, side by side.

        Takes back the merges inside both, latest first. At no time may the two tokens that touch be
        able to join by a merge that comes before the one which changed them. Of equal
        merges, the leftmost comes first."""
        rank, halves, joined = self.rank, self.halves, self.joined
        ties = False
        while True:
            merge = joined.get((left, right))
            if merge is not None and (merge < until or (ties and merge == until)):
                return False
            last = max(rank[left], rank[right])
            if last < 0:
                return True
            until, ties = last, rank[right] == last
            if ties:
                right = halves[right][0]
            else:
                left = halves[left][1]

    def ids(self, part: str, until: int = 1 << 62) -> list[int]:
        """Token ids of a part of a text in which spaces are already marked, after all merges before rank ``until``."""
        n = len(part)
        last = [-1] * (n + 1)  # the last token of each prefix; -1 for a character that no token has
        size = [1] * (n + 1)
        halves, tested = self.halves, self.tested
        if len(tested) > REMEMBERED_PAIRS:
            tested.clear()
        for end, (length, token) in self.tokens.iter(part):
            end += 1
            if last[end] < 0 and token in halves:
                left = last[end - length] if end > length else -1
                if left >= 0:
                    apart = tested.get((left, token))
                    if apart is None:
                        apart = tested[left, token] = self.stay_apart(left, token, until)
                    if not apart:
                        continue
                last[end], size[end] = token, length
        found = []
        while n:
            if last[n] >= 0:
                found.append(last[n])
            else:
                found += [self.byte_ids[b] for b in reversed(part[n - 1].encode("utf-8", "replace"))]
            n -= size[n]
        return found[::-1]


def _parts_pattern(pieces: dict[str, int]) -> re.Pattern:
    """Cuts texts only where no piece reaches across.

    These are the places before marked spaces, around control characters without a piece, and
    between Latin letters and anything else, as far as the pieces allow it."""
    pairs = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
    if any(b == SPACE != a for a, b in pairs):
        return re.compile("(?s).+")
    letters = set("".join(pieces))
    alone = "".join(re.escape(c) for c in map(chr, range(32)) if c not in letters)
    latin = re.compile(f"[{LATIN}]")
    if any(bool(latin.match(a)) != bool(latin.match(b)) for a, b in pairs if a != SPACE):
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|(?s:.)")
    return re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}{alone}]+|{SPACE}+|(?s:.)")


class _Remembered(dict):
    """Packed token ids of parts of texts; new parts are encoded when they are first asked for."""

    def __init__(self, model: PieceModel):
        self.model, self.bytes = model, 0

    def __missing__(self, part: str) -> bytes:
        packed = array("i", self.model.ids(part)).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = packed
            self.bytes += _ENTRY_BYTES + 4 * len(part)
        return packed


class Encoder:
    """Encodes Arrow arrays of texts with one model."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.known = _Remembered(self.model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text with the end id behind them; NULL counts as the empty text."""
        end, cut = array("i", [self.model.end]).tobytes(), self.model.parts.findall
        packed = []
        for text in texts:
            text = text.as_py()
            if self.known.bytes > REMEMBERED_BYTES:
                self.known = _Remembered(self.model)
            parts = cut(SPACE + text.replace(" ", SPACE)) if text else ()
            packed.append(b"".join(map(self.known.__getitem__, parts)) + end)
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


@lru_cache(maxsize=2)
def _encoder(file: str) -> Encoder:
    return Encoder(SparkFiles.get(file))


@lru_cache(maxsize=2)
def _piece_file(file: str) -> PieceFile:
    return PieceFile(SparkFiles.get(file))


def encode(text: Column, file: str) -> Column:
    """Token ids of each whole text and the end id; NULL and empty texts have the end id only."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoder(file).encode(texts)

    return ids_of(text)


def decode(ids: Column, file: str) -> Column:
    """The text of each list of token ids."""

    @F.arrow_udf("string")
    def texts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _piece_file(file).decode(lists)

    return texts_of(ids)


def encode_and_decode(text: Column, file: str) -> Column:
    """The token ids of each whole text and the end id (``ids``), and the text that these decode to (``decoded``).

    One worker does both, a slice of the texts at a time, so that an executor holds each model once."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both_of(texts: pa.Array) -> pa.Array:
        give_back_memory()
        encoder = _encoder(file)
        return ids_and_texts(texts, encoder.encode, encoder.model.decode)

    return both_of(text)


def piece_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the tokens again and fingerprint both."""
    file = shipped(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    both = read_table(spark, base_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), file).alias("both"))
    return both.select("doc_id", "both.ids", "both.decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
