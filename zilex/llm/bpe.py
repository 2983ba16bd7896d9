"""Byte-pair encoding and decoding of whole documents with a public tokenizer's file.

The encoding of a word is found without replaying merges. Of all ways to cut a word into
tokens, its encoding is the one in which every token fits the one before it. So the longest
token that fits is taken from the left, and given up for a shorter one where nothing fits
after it. Every prefix has one encoding, too; no place in a word is thus reached twice.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zilex.llm.sizes import limit_batches

# Pieces of text whose ids a task remembers from one text to the next.
REMEMBERED = 300_000

# What the tokenizer file's \s matches; Python's own \s also has U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is visible, else the next free one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Known:
    """Ids, as int32 bytes, that a task remembers: of normalised words, and of the pieces
    between white space, which are thus normalised once and not in every text."""

    def __init__(self):
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Letters of the longest token that starts with the same three characters.
        self.longest: dict[str, int] = {}
        for token in self.vocab:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 2), len(token.removesuffix(self.end)))
        self.tokens = np.empty(max([*self.vocab.values(), *self.special.values()]) + 1, dtype=object)
        for token, i in (self.vocab | self.special).items():
            self.tokens[i] = token
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.vocab[left], self.vocab[right]
            self.ranks[pair] = rank
            self.parts.setdefault(self.vocab[left + right], pair)
        self.letters = byte_letters()
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.fitting: set[int] = set()  # pairs of tokens that may stand side by side
        self.clashing: set[int] = set()  # and pairs that would merge differently

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge of a token while it is built, each with the rank of
        the merge that takes it up."""
        edge = [(token, math.inf)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            edge.append((token, self.ranks[pair]))
        return edge[::-1]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        They do unless, at some point of the merging, the symbols that meet between
        them can merge before either is taken up by its own token."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = lefts[i], rights[j]
            merge = self.ranks.get((left, right), math.inf)
            # Of equal merges, the leftmost comes first.
            if merge < left_until and merge <= right_until and merge < math.inf:
                return False
            if left_until == right_until == math.inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def _fit(self, left: int, right: int) -> bool:
        """:meth:`fits`, remembered for every pair of tokens."""
        pair = left << 32 | right
        if pair in self.fitting:
            return True
        if pair in self.clashing:
            return False
        fits = self.fits(left, right)
        (self.fitting if fits else self.clashing).add(pair)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """The ids of a normalised word."""
        token_of, longest, fitting = self.vocab.get, self.longest.get, self.fitting
        marked = word + self.end
        token = token_of(marked)
        if token is not None:
            return [token]
        size = len(word)
        ids, starts = [], []
        start, stop = 0, min(size - 1, longest(marked[:3], 2))
        while True:
            while stop > start:
                token = token_of(marked[start:stop] if stop < size else marked[start:])
                if token is not None and (not ids or ids[-1] << 32 | token in fitting or self._fit(ids[-1], token)):
                    break
                stop -= 1
            else:
                if not ids:
                    raise ValueError(f"no tokens make up {word!r}")
                ids.pop()
                start, stop = starts.pop(), start - 1
                continue
            ids.append(token)
            if stop == size:
                return ids
            starts.append(start)
            start, stop = stop, min(size, stop + longest(marked[stop : stop + 3], 2))

    def _words(self, piece: str) -> list[str]:
        """The words of a piece of text without white space, in the vocabulary's letters."""
        if piece.isascii() and piece.isalpha():
            return [piece if piece.islower() else piece.lower()]
        # Each character is lowered by itself, so a final sigma is not special.
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        words = self.word.findall(text)
        if text.isascii() and text.isprintable():
            return words
        return [w.encode().decode("latin-1").translate(self.letters) for w in words]

    def _sections(self, text: str) -> list[str]:
        """The text's pieces; special tokens stand alone, wherever they occur."""
        if self.special_pattern and "<|" in text:
            parts = self.special_pattern.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._split(part))]
        return self._split(text)

    @staticmethod
    def _split(text: str) -> list[str]:
        if any(c in text for c in _NOT_SPACE):
            return [p for p in _SPACE.split(text) if p]
        return text.split()

    def encode(self, texts: Iterable[str], known: Known) -> list[bytes]:
        """The ids of each text, as int32 bytes. ``known`` keeps those of pieces and words
        for the next text."""
        return [self._encode_text(text, known) for text in texts]

    def _encode_text(self, text: str, known: Known) -> bytes:
        if len(known.pieces) > REMEMBERED:
            known.pieces.clear()
            known.words.clear()
        if not known.pieces:
            known.pieces |= {token: array("i", [i]).tobytes() for token, i in self.special.items()}
        section = self._sections(text)
        for piece in set(section).difference(known.pieces):
            own = self._words(piece)
            for word in own:
                if word not in known.words:
                    known.words[word] = array("i", self.encode_word(word)).tobytes()
            known.pieces[piece] = known.words[own[0]] if len(own) == 1 else b"".join([known.words[w] for w in own])
        return b"".join(map(known.pieces.__getitem__, section))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def _model(tokenizer_json: str) -> WordBpe:
    return WordBpe(tokenizer_json)


def _encode(model: WordBpe, texts: pa.Array, known: Known) -> pa.ListArray:
    ids = model.encode((text.as_py() or "" for text in texts), known)
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decode(model: WordBpe, ids: pa.ListArray) -> pa.Array:
    rows = (None if not row.is_valid else model.decode(row.values.to_numpy(zero_copy_only=False)) for row in ids)
    return pa.array(rows, pa.string())


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array<int>): the ids of each whole text.

    Null and empty texts have no ids. The file's special tokens are recognised inside
    texts, as its library does; none are added.
    """
    limit_batches(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = _model(file.value), Known()
        for batch in batches:
            yield _encode(model, batch, known)

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(text_col))


def decode_ids(docs: DataFrame, tokenizer_json: str, ids_col: str | Column = "token_ids") -> DataFrame:
    """Adds ``decoded``: the tokens of ``ids_col`` joined by spaces, with their word-end
    marks, which is how a file without a decoder decodes. Null ids give null."""
    limit_batches(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decode(_model(file.value), batch)

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Adds ``encoded``, a struct of ``token_ids`` and of what they decode to (``decoded``),
    as :func:`encode_texts` and :func:`decode_ids` give them, without sending the ids to a
    second Python process. A column ``encoded`` is replaced."""
    limit_batches(docs.sparkSession)
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = _model(file.value), Known()
        for batch in batches:
            ids = _encode(model, batch, known)
            yield pa.StructArray.from_arrays([ids, _decode(model, ids)], ["token_ids", "decoded"])

    return docs.withColumn("encoded", F.arrow_udf(both, "token_ids array<int>, decoded string")(text_col))
