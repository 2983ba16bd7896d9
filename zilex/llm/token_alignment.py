"""Which tokens of two tokenizers cover the same text, and how usual each pairing is.

Both tokenizers cut the same bytes, so a token of one overlaps a run of tokens of the
other. Tokens that overlap, directly or through others, form a group. Every token points
to the farthest-right token it overlaps, and replacing each pointer by its target's own
pointer doubles its reach; once nothing changes, all tokens of a group point to its last
one. The tokens of many texts are settled together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zilex.llm.bpe import byte_letters
from zilex.llm.sizes import limit_batches

# Bytes of text aligned together; a longer text is aligned alone.
TOGETHER = 500_000
# Most pairs that are broadcast; rarer ones are looked up by a shuffle.
FREQUENT_PAIRS = 500_000

# How the byte-level vocabulary's own library cuts text into words.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster library can't cut texts with longer runs of white space.
_LONG_SPACE = re.compile(r"\s{50000}")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a: int, b: int, times: int>>"


class ByteTokens:
    """A byte-level BPE vocabulary, read from a tokenizer's JSON text. Its special tokens
    are plain text."""

    def __init__(self, tokenizer_json: str):
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        special = {token["content"] for token in json.loads(tokenizer_json)["added_tokens"]}
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
        self.bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        # Ids count the merges in their order, so they serve as ranks.
        self.fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.exact.encode(text, add_special_tokens=False).ids
            if len(text) > 50_000 and _LONG_SPACE.search(text)
            else self.fast.encode_ordinary(text)
            for text in texts
        ]


class PieceTokens:
    """A vocabulary of pieces with byte fallback, read from a model file's content."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.bytes = [
            bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
            for piece in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Side:
    """One tokenizer's tokens of several texts in a row: their ids, where each ends in the
    joined bytes, and how many there are up to the end of each text."""

    ids: np.ndarray
    ends: np.ndarray
    to: np.ndarray

    @classmethod
    def of(cls, texts: list[list[int]], lengths: np.ndarray) -> Side:
        to = np.cumsum([0, *map(len, texts)])
        ids = np.fromiter(chain.from_iterable(texts), np.int64, to[-1])
        return cls(ids, np.cumsum(lengths[ids]), to)


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For the tokens of both sides, a's before b's, the last token of their group.

    The sides cover the same bytes. A group's last token is the one of b that ends where
    a token of a ends too.
    """
    beside_a = np.searchsorted(b_ends, a_ends)
    beside_b = np.searchsorted(a_ends, b_ends)
    closing = a_ends[beside_b] == b_ends
    own = np.arange(len(b_ends)) + len(a_ends)
    target = np.concatenate([beside_a + len(a_ends), np.where(closing, own, beside_b)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target
        target = farther


def align(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of every token of ``a`` and of ``b``, counted from 0 over all texts, and
    the overlapping pairs as rows (index in a, index in b)."""
    if not len(a.ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    last = last_tokens(a.ends, b.ends)
    groups = np.searchsorted(np.unique(last), last)
    # Between two neighbouring ends lies text of exactly one pair.
    ends = np.union1d(a.ends, b.ends)
    pairs = np.stack([np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)], axis=1)
    return groups[: len(a.ids)], groups[len(a.ids) :], pairs


class Aligner:
    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.sides = ByteTokens(tokenizer_json), PieceTokens(piece_model)
        self.lengths = [np.array([len(token) for token in side.bytes]) for side in self.sides]
        self.numbers = [str(i) for i in range(max(map(len, self.lengths)))]

    def _tokens(self, texts: list[str]) -> list[list[list[int]]]:
        """Ids by both tokenizers; none where a tokenizer changes the text."""
        both = [self.sides[0].encode([" " + text for text in texts]), self.sides[1].encode(texts)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(
                b"".join(map(side.bytes.__getitem__, ids[i])) != whole for side, ids in zip(self.sides, both, strict=True)
            ):
                both[0][i] = both[1][i] = []
        return both

    def __call__(self, texts: list[str]) -> pa.RecordBatch:
        a, b = (Side.of(ids, lengths) for ids, lengths in zip(self._tokens(texts), self.lengths, strict=True))
        a_groups, b_groups, pairs = align(a, b)
        text_of = np.repeat(np.arange(len(texts)), np.diff(a.to))[pairs[:, 0]]
        groups_to = np.concatenate([[-1], b_groups])[b.to] + 1

        # Distinct pairs of each text, with how often they occur.
        of_b = len(self.lengths[1])
        of_text = len(self.lengths[0]) * of_b
        keys, times = np.unique(text_of * of_text + a.ids[pairs[:, 0]] * of_b + b.ids[pairs[:, 1]], return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) * of_text)
        struct = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (keys % of_text // of_b, keys % of_b, times)], ["a", "b", "times"]
        )
        columns = {
            "n_a": np.diff(a.to),
            "n_b": np.diff(b.to),
            "n_groups": np.diff(groups_to),
            "n_links": np.bincount(text_of, minlength=len(texts)),
        }
        return pa.RecordBatch.from_arrays(
            [
                *(pa.array(x, pa.int64()) for x in columns.values()),
                pa.array(self._written(a, b, a_groups, b_groups), pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct),
            ],
            [*columns, "groups", "pairs"],
        )

    def _written(self, a: Side, b: Side, a_groups: np.ndarray, b_groups: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        if not len(a.ids):
            return [""] * (len(a.to) - 1)
        # Tokens in the order written: by group, a's before b's.
        at_a = np.arange(len(a.ids)) + np.searchsorted(b_groups, a_groups, side="left")
        at_b = np.arange(len(b.ids)) + np.searchsorted(a_groups, b_groups, side="right")
        ids, place = np.empty((2, len(a.ids) + len(b.ids)), np.int64)
        ids[at_a], ids[at_b] = a.ids, b.ids
        place[at_a], place[at_b] = 2 * a_groups, 2 * b_groups + 1
        # Within a side places stay equal, from a to b they grow by one from an even number.
        after = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2)).tolist()
        parts = [""] * (2 * len(ids))
        parts[::2] = map(self.numbers.__getitem__, ids.tolist())
        parts[1:-1:2] = map(",|;".__getitem__, after)
        to = (2 * (a.to + b.to)).tolist()
        return ["".join(parts[begin : max(end - 1, begin)]) for begin, end in zip(to, to[1:], strict=False)]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= TOGETHER:
            yield block
            block, size = [], 0
    yield block


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """Adds ``aligned``, a struct of the numbers of tokens by the byte-level tokenizer
    (n_a) and by the piece model (n_b), of groups and of links (overlapping pairs), the
    ``groups`` as ``a1,a2|b1;a3|b2,b3``, and the distinct ``pairs`` with their times.

    The piece model puts a space before the text, so the other tokenizer gets one too.
    Texts that are null or empty, or that a tokenizer changes, have no tokens. A column
    ``aligned`` is replaced.
    """
    limit_batches(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*files.value)
        for batch in batches:
            yield pa.concat_arrays([aligner(texts).to_struct_array() for texts in _blocks(batch)])

    return docs.withColumn("aligned", F.arrow_udf(aligned, ALIGNED)(text_col))


def score_links(docs: DataFrame, pairs_col: str = "pairs", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds ``count_sum``, the sum over a document's links of how many links of the whole
    table join the same two ids, and ``n_best``, how many of its links join their b id to
    the a id most usual for it (several if equal). Both are 0 without links.

    ``docs`` is read several times and must return the same rows each time, so pass a
    stored table. Pairs that make up more than one link in ``frequent_pairs`` are
    broadcast: there can't be more of them than that. The rest are joined by a shuffle,
    in which no pair has more than that small share. Columns of these names are replaced,
    as is ``row_no``.
    """
    docs = docs.withColumn("row_no", F.monotonically_increasing_id())
    links = docs.select("row_no", F.inline(pairs_col))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count")).checkpoint()
    # One row per id of the vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    ranked = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * frequent_pairs > total

    looked_up = links.join(F.broadcast(ranked.where(frequent)), ["a", "b"], "left")
    rare = looked_up.where(F.col("count").isNull()).drop("count", "best").join(ranked.where(~frequent), ["a", "b"])
    sums = (
        looked_up.where(F.col("count").isNotNull())
        .unionByName(rare)
        .groupBy("row_no")
        .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    return (
        docs.drop("n_best", "count_sum", pairs_col)
        .join(sums, "row_no", "left")
        .drop("row_no")
        .fillna(0, ["n_best", "count_sum"])
    )
