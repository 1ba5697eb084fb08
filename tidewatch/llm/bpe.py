"""Exact byte-pair encoding of whole texts, and decoding.

Encoding doesn't replay the merges.  For every prefix of a word there is exactly
one token that the prefix's encoding ends with: the token that ends there and
that merging would leave beside the last token of what comes before it.  An
automaton finds the tokens that end at each position, a test of the two
neighbours picks the one, and following these last tokens back from the end of
the word gives its ids.  The work grows with the length of the word, however long it is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

NEVER = 1 << 60
WORD_END = "\0"
SLICE_CHARS = 1_000_000
CACHED = 250_000


def remember(known: dict, key: object, value: object) -> None:
    """Add to a memory that forgets everything when it is full."""
    if len(known) >= CACHED:
        known.clear()
    known[key] = value


class Codec:
    """Text to ids and back, for one vocabulary file of kind BPE (the file's content as text).

    The file's own rules normalise a text and cut it into words.  Its special
    tokens are recognised inside texts.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                                                "byte_fallback", "ignore_merges")):
            raise ValueError("only plain BPE vocabularies are supported")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must be matched as they are")
        rules = Tokenizer.from_str(vocabulary)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.words = rules.pre_tokenizer.pre_tokenize_str
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = [""] * (1 + max([*model["vocab"].values(), *self.special.values()]))
        for token, number in [*model["vocab"].items(), *self.special.items()]:
            self.tokens[number] = token
        self._learn(model["vocab"], [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]])
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _learn(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            self.rank.setdefault(pair, rank)
            made.setdefault(vocab[left + right], (*pair, rank))
        # The pieces at a token's left and right edge while it is merged, and the rank of the merge that ends each.
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        whole = set()
        for token, number in sorted(vocab.items(), key=lambda item: made.get(item[1], (0, 0, -1))[2]):
            if number in made:
                first, second, rank = made[number]
                self.left[number] = [(number, NEVER), (first, rank), *self.left[first][1:]]
                self.right[number] = [(number, NEVER), (second, rank), *self.right[second][1:]]
                if first not in whole or second not in whole or not self._apart(first, second, rank):
                    continue
            else:
                self.left[number] = self.right[number] = [(number, NEVER)]
            whole.add(number)
            ends = bool(self.suffix) and token.endswith(self.suffix)
            text = token[:-len(self.suffix)] + WORD_END if ends else token
            self.automaton.add_word(text, (len(text), number))
        self.automaton.make_automaton()

    def _apart(self, first: int, second: int, until: int = NEVER) -> bool:
        """Whether no merge before rank ``until`` joins pieces across the border of two neighbouring tokens.

        Of equal merges the leftmost comes first: one that takes the left piece
        goes before the border, one that takes the right piece after it.
        """
        for a, end_a in self.right[first]:
            for b, end_b in self.left[second]:
                rank = self.rank.get((a, b), NEVER)
                if rank < end_a and rank <= end_b and rank < until:
                    return False
        return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, as the pre-tokenizer gives it."""
        if not word:
            return []
        text = word + WORD_END if self.suffix else word
        # last[i]: start and id of the token that the encoding of the first i characters ends with.
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, (length, number) in self.automaton.iter(text):
            start = end + 1 - length
            if last[end + 1] is not None:
                continue
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before[1] * len(self.tokens) + number
                fits = pairs.get(pair)
                if fits is None:
                    fits = self._apart(before[1], number)
                    remember(pairs, pair, fits)
                if not fits:
                    continue
            last[end + 1] = start, number
        ids, at = [], len(text)
        while at:
            at, number = last[at]
            ids.append(number)
        return ids[::-1]

    def _piece(self, piece: str) -> bytes:
        ids = []
        for part in self.specials.split(piece) if self.special else [piece]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part:
                for word, _ in self.words(self.normalize(part)):
                    found = self.known_words.get(word)
                    if found is None:
                        found = array("i", self.word_ids(word)).tobytes()
                        if len(word) < 64:
                            remember(self.known_words, word, found)
                    ids.append(found)
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers.

        No token crosses white space, so the ids of pieces between spaces are remembered.
        """
        known, out = self.known, []
        for piece in (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "):
            ids = known.get(piece)
            if ids is None:
                ids = self._piece(piece)
                if len(piece) < 64:
                    remember(known, piece, ids)
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def _slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` altogether."""
    start = total = 0
    for row, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield start, row + 1
            start, total = row + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the token ``ids`` of every whole text; a null text is empty.

    The ids are those of the vocabulary's own library without special tokens
    around the text.  Rows that repeat are encoded as often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(vocabulary).encode
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(len(keep))), 0).to_pylist()
            for start, end in _slices(lengths, SLICE_CHARS):
                part = batch.slice(start, end - start)
                ids = [encode(value.as_py()) for value in part.column(len(keep))]
                offsets = np.cumsum([0, *[len(i) // 4 for i in ids]])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*keep, "ids"])

    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the ids' tokens as the vocabulary spells them, joined by one space.

    This is what a vocabulary file without a decoder of its own decodes to.  Null ids give a null.
    """
    at = encoded.columns.index(ids)
    others = [name for name in encoded.columns if name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(codec(vocabulary).tokens, pa.string())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_pylist()
            for start, end in _slices(sizes, SLICE_CHARS // 4):
                part = batch.slice(start, end - start)
                lists = part.column(at)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                texts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                                 tokens.take(lists.flatten()))
                decoded = pc.if_else(lists.is_valid(), pc.binary_join(texts, " "), None)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*others, "decoded"])

    schema = T.StructType([*[encoded.schema[c] for c in others], T.StructField("decoded", T.StringType())])
    return encoded.select(*others).mapInArrow(run, schema)
