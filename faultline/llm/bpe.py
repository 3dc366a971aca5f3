"""Byte-pair encoding and decoding with a public tokenizer file.

A word's merges run over a segment tree: its leaves hold the merge ranks of
adjacent tokens and its root the lowest rank, the leftmost one of equal ranks.
Each merge updates three leaves, so a word of any length takes n log n steps. All new words
of a batch of texts are merged together, each with its own tree. Words end at white
space, and every Python worker remembers the tokens of the words it meets.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.common import give_back_memory, unused_name
from faultline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# A worker forgets its words when they take so many bytes, and never keeps longer ones than this.
REMEMBERED_BYTES = 12_000_000
LONGEST_REMEMBERED = 100
# What Python needs for a word and its tokens beside their own bytes.
_ENTRY_BYTES = 170
# Bytes of text whose new words are merged together.
BATCH_BYTES = 1_000_000

# Most words: ASCII letters, perhaps with punctuation behind them.
_PLAIN = re.compile(rb"([A-Za-z]+)([!-&(-/:-;=-@[-`{-~]*)")
# Characters that need no normalisation but lower case, and how the split pattern sees them.
_SIMPLE = re.compile("[!-~\xa1-\xff]*")
_SIMPLE_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Merges:
    """Merge rules (pairs of token ids in order of rank, and what they become)."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([(a << 32) + b for a, b in pairs], np.int64).reshape(-1)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = np.append(keys[order], 1 << 62), np.append(order, 0), np.array(merged, np.int32)

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Rank and place of each pair in one number; ``_NO_MERGE`` if no rule joins it."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), (self.ranks[at] << 32) + place, _NO_MERGE)


_NO_MERGE = 1 << 62


def merge_words(tokens: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply ``merges`` to many words at once, one row of token ids each, padded with -1.

    Every word has its own segment tree over the ranks of its adjacent pairs. In each round the
    root names the leftmost pair of lowest rank, which is merged, and the three leaves
    that this touches are updated up to the root. Words leave when nothing is left to merge.
    In the result, -1 also fills the places of tokens merged into their left neighbour."""
    n, width = tokens.shape
    leaves = 1 << max(0, (width - 2)).bit_length()
    done = np.full((n, leaves + 2), -1, np.int32)
    done[:, :width] = tokens
    after = np.broadcast_to(np.arange(1, leaves + 3), done.shape).copy()  # the last column stands for no token
    before = np.broadcast_to(np.arange(-1, leaves + 1), done.shape).copy()
    tree = np.full((n, 2 * leaves), _NO_MERGE, np.int64)
    tree[:, leaves:] = merges.leaf(done[:, :leaves], done[:, 1 : leaves + 1], np.arange(leaves))
    for level in range(leaves.bit_length() - 2, -1, -1):
        low = 1 << level
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
    rows = np.arange(n)
    while len(rows := rows[tree[rows, 1] < _NO_MERGE]):
        best = tree[rows, 1]
        left = best & 0xFFFFFFFF
        gone = after[rows, left]
        right, prior = after[rows, gone], before[rows, left]
        token = merges.merged[best >> 32]
        done[rows, left], done[rows, gone] = token, -1
        after[rows, left], before[rows, right] = right, left
        for place, value in (
            (gone, _NO_MERGE),
            (left, merges.leaf(token, done[rows, right], left)),
            (prior, merges.leaf(np.where(prior >= 0, done[rows, prior], -1), token, prior)),
        ):
            inside = (place >= 0) & (place < leaves)
            at, node = rows[inside], leaves + place[inside]
            tree[at, node] = value if isinstance(value, int) else value[inside]
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                tree[at, node] = np.minimum(tree[at, 2 * node], tree[at, 2 * node + 1])
    return done[:, :width]


class Vocabulary:
    """A tokenizer file, and the words met so far with their token ids as packed int32.

    Words are free of ASCII white space. The file's own rules normalise and split them;
    special tokens in a text stand for themselves. Files that split otherwise, or whose models need
    more than plain merges, are refused."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = next((p for p in steps if p["type"] == "Split"), {"pattern": {}})
        normal = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        plain = model["type"] == "BPE" and not any(
            model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        )
        known = split["pattern"].get("Regex") == _SPLIT_PATTERN and split["behavior"] == "Removed" and normal == ["NFC", "Replace", "Lowercase"]
        if not plain or not known or any(t["normalized"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: only lower-casing BPE files that drop white space between words are supported")
        library = Tokenizer.from_file(path)
        self.normalize, self.split, self.decoder = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str, library.decoder
        ids = model["vocab"]
        letters = byte_letters()
        self.bytes = {c: b for b, c in enumerate(letters)}
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + (model.get("end_of_word_suffix") or "")] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = Merges([(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs])
        names = {i: t for t, i in {**ids, **self.special}.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.words: dict[bytes, bytes] = {}
        self.word_bytes = 0

    def pieces(self, word: bytes) -> list[bytes | int]:
        """What a word splits into: pieces in UTF-8, and ids of special tokens."""
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            return [letters.lower(), marks] if marks else [letters.lower()]
        text = word.decode("utf-8", "replace")
        if _SIMPLE.fullmatch(text) and "<|" not in text:
            return [p.encode() for p in _SIMPLE_PIECES.findall(text.lower())]
        found: list[bytes | int] = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += (bytes(map(self.bytes.__getitem__, p)) for p, _ in self.split(self.normalize(part)))
        return found

    def merged(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Packed token ids of different pieces, those of similar length merged together."""
        found = {}
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        classes = np.ceil(np.log2(np.maximum(sizes, 2) - 0.5)).astype(int)
        for c in np.unique(classes):
            chosen = np.flatnonzero(classes == c)
            some, length = [pieces[i] for i in chosen], sizes[chosen]
            flat = np.frombuffer(b"".join(some), np.uint8)
            inside = np.arange(length.max()) < length[:, None]
            tokens = np.full(inside.shape, -1, np.int32)
            tokens[inside] = self.inner[flat]
            ends = np.cumsum(length) - 1
            tokens[np.arange(len(some)), length - 1] = self.last[flat[ends]]
            tokens = merge_words(tokens, self.merges)
            left = tokens >= 0
            packed = tokens[left].astype("<i4").tobytes()
            stops = [0, *(4 * np.cumsum(left.sum(axis=1))).tolist()]
            found.update((p, packed[a:b]) for p, a, b in zip(some, stops, stops[1:]))
        return found

    def learn(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of different words; new ones are merged together and remembered."""
        known = self.words
        new = [w for w in words if w not in known]
        if self.word_bytes > REMEMBERED_BYTES:
            self.words = known = {w: known[w] for w in words if w in known}
            self.word_bytes = sum(len(w) + len(t) + _ENTRY_BYTES for w, t in known.items())
        cut = [self.pieces(w) for w in new]
        packed = self.merged(list({p for pieces in cut for p in pieces if isinstance(p, bytes)})) if new else {}
        for word, pieces in zip(new, cut):
            if len(pieces) == 1 and isinstance(pieces[0], bytes):
                known[word] = packed[pieces[0]]
            else:
                known[word] = b"".join([packed[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in pieces])
        found = [known[w] for w in words]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
            else:
                self.word_bytes += len(word) + len(known[word]) + _ENTRY_BYTES
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text. Each different word is looked up once."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        packed = self.learn(coded.dictionary.cast(pa.binary()).to_pylist())
        ids = np.frombuffer(b"".join(packed), "<i4")
        length = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        start = np.cumsum(length) - length
        word = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(length[word]))
        places = np.repeat(start[word] - ends[:-1], length[word]) + np.arange(ends[-1])
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids[places]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids as the file's decoder builds them; without one, tokens joined by spaces."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array([self.decoder.decode(t) for t in tokens.to_pylist()], pa.string())


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``BATCH_BYTES``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + BATCH_BYTES)))
        yield texts.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=4)
def _vocabulary(file: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(file))


def shipped(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name they know it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(text: Column, file: str) -> Column:
    """Token ids of each whole text, without special tokens added; NULL and blank texts have none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        give_back_memory()
        vocabulary = _vocabulary(file)
        parts = [vocabulary.encode(part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, file: str) -> Column:
    """The text of each list of token ids; special tokens are kept."""

    @F.arrow_udf("string")
    def texts_of(lists: pa.Array) -> pa.Array:
        return _vocabulary(file).decode(lists)

    return texts_of(ids)


def encode_and_decode(text: Column, file: str) -> Column:
    """The token ids of each whole text (``ids``), and the text that these decode to (``decoded``).

    Spark evaluates ``encode`` once more for each function that takes its result. Here every text is encoded once."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both_of(texts: pa.Array) -> pa.Array:
        give_back_memory()
        vocabulary = _vocabulary(file)
        return ids_and_texts(texts, vocabulary.encode, vocabulary.decode)

    return both_of(text)


def ids_and_texts(texts: pa.Array, encode_part: Callable, decode_part: Callable) -> pa.Array:
    """Encode and decode one slice of ``texts`` after the other; a struct of both for each text."""
    found = [pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))]
    for part in text_slices(texts):
        ids = encode_part(part)
        found.append(pa.StructArray.from_arrays([ids, decode_part(ids)], ["ids", "decoded"]))
    return pa.concat_arrays(found)


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the tokens again and fingerprint both."""
    file = shipped(spark, _tokenizer_path())
    both = read_table(spark, base_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), file).alias("both"))
    return both.select("doc_id", "both.ids", "both.decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's columns with ``token_ids`` in place of the text. If there is such a column already,
    the new one gets underscores behind its name."""
    file = shipped(spark, _tokenizer_path())
    return docs.withColumn("text", encode(F.col("text"), file)).withColumnRenamed("text", unused_name(docs.columns, "token_ids"))
