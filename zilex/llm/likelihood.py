"""Log probabilities of texts: a mixture of bit predictors, and word counts as a base line.

The mixture reads a text byte by byte and each byte bit by bit. Three predictors give a
probability for the next bit, each from how often it followed its own context in the
training texts: the last two or three bytes, or the current word so far. Contexts
are hashed into tables of fixed size. The predictions are combined as log odds with
weights chosen by the bit's position. Every text starts from the same weights and
adapts them to itself after every bit, by how wrong the mixed prediction was.

The base line scores a text by the counts of its words. Counts of frequent words are
broadcast, up to a fixed number; rarer words meet their counts in a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex.llm.hashing import hash_words, mix, odd_numbers
from zilex.llm.sizes import limit_batches
from zilex.session import checkpoint_root

CONTEXTS = 3
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# Pieces in which the tables are summed up.
PARTS = 64
# How far a bit moves the weights, and where they start.
LEARNING = 0.01
FIRST_WEIGHT = 0.4
# The mixture never counts on a value by more than these log odds.
SUREST = 15
# Bytes whose predictions are held at once.
SLAB_BYTES = 100_000
BLOCK_BYTES = 2_000_000
# Bytes of text sorted by length together, before they are read in blocks.
SORTED_BYTES = 20_000_000
# Words whose counts are broadcast: 16 bytes each.
FREQUENT_WORDS = 500_000

_PAD = b"\0" * 4  # ends a text and keeps its neighbour out of its contexts
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTERS = odd_numbers(256, seed=5)
_BITS = range(7, -1, -1)


class Block:
    """Texts laid out in one array, each with a closing zero byte, and the hashed
    contexts of every byte."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(_PAD + b"".join([t.translate(_LOWER) + _PAD for t in texts]), np.uint8)
        sizes = np.array([len(t) + 1 for t in texts])
        ends = np.cumsum(sizes)
        # Numbers of places take four bytes where they fit, as there is one for every byte.
        number = np.int32 if len(data) < 2**31 else np.int64
        self.text = np.repeat(np.arange(len(texts), dtype=number), sizes)
        self.place = np.arange(ends[-1], dtype=number)
        self.place -= np.repeat((ends - sizes).astype(number), sizes)
        at = np.arange(4, ends[-1] + 4, dtype=number)
        at += 3 * self.text
        self.byte = data[at].astype(np.uint32)
        words = _words_so_far(data, number)[at - 1]
        two = data[at - 1].astype(np.uint32)
        two |= data[at - 2].astype(np.uint32) << 8
        three = data[at - 3].astype(np.uint32) << 16
        three |= two
        two *= np.uint32(0x85EBCA6B)
        three *= np.uint32(0xC2B2AE35)
        self.contexts = [two, three, words]


def _slots(context: np.ndarray, byte: np.ndarray, bit: int) -> np.ndarray:
    """Where a predictor keeps its counts for this bit, given the higher bits."""
    x = (context + ((byte | np.uint32(256)) >> np.uint32(bit + 1))) * np.uint32(0x9E3779B1)
    return x >> np.uint32(32 - SLOT_BITS)


def _words_so_far(data: np.ndarray, number: type) -> np.ndarray:
    """A hash of the current word up to each byte; 0 between words. Places are counted as
    ``number``."""
    between = data <= 32
    space = np.arange(len(data), dtype=number)
    space[~between] = 0
    np.maximum.accumulate(space, out=space)
    inside = np.arange(len(data), dtype=number)
    inside -= space
    sums = _LETTERS[data]
    sums *= odd_numbers(int(inside.max()) + 1, seed=6)[inside]
    sums[between] = 0
    del between, inside
    np.cumsum(sums, out=sums)
    words = np.empty(len(data), np.uint32)
    for begin in range(0, len(data), SLAB_BYTES):
        part = slice(begin, begin + SLAB_BYTES)
        words[part] = mix(sums[part] - sums[space[part]]) >> np.uint64(32)
    return words


def _blocks(texts: Iterable[pa.Scalar]) -> Iterator[list[bytes]]:
    """The texts, given as binary values, in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often 0 and 1 followed in each slot, over all texts of a task."""
    counts = np.zeros((CONTEXTS, 2 * SLOTS), np.int64)
    for texts in _blocks(text for batch in batches for text in batch.column(0).cast(pa.large_binary())):
        block = Block(texts)
        for bit in _BITS:
            value = block.byte >> np.uint32(bit) & np.uint32(1)
            for c, context in enumerate(block.contexts):
                slots = _slots(context, block.byte, bit) << np.uint32(1) | value
                counts[c] += np.bincount(slots, minlength=2 * SLOTS)
        del block  # before the next one takes its memory
    if counts.any():
        yield _packed(counts.reshape(PARTS, -1), range(PARTS))


def _packed(parts, numbers) -> pa.RecordBatch:
    packed = [zlib.compress(np.ascontiguousarray(p).tobytes(), 1) for p in parts]
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rows of each part, one row at a time; parts arrive in order."""
    part, total = None, None
    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(zlib.decompress(packed.as_py()), np.int64)
            if number != part:
                if part is not None:
                    yield _packed([total], [part])
                part, total = number, np.zeros(len(counts), np.int64)
            total += counts
    if part is not None:
        yield _packed([total], [part])


def train_mixture(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """The predictors' log odds of a one bit, (CONTEXTS, SLOTS), learnt from all rows."""
    limit_batches(texts.sparkSession)
    schema = "part int, counts binary"
    summed = (
        texts.select(text_col)
        .mapInArrow(_count_bits, schema)
        .repartition(PARTS, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_add_up, schema)
    )
    counts = np.zeros((PARTS, 2 * CONTEXTS * SLOTS // PARTS), np.int64)
    for row in summed.toLocalIterator():
        counts[row.part] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    zeros, ones = counts.reshape(CONTEXTS, SLOTS, 2).transpose(2, 0, 1)
    return np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32)


def _slabs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of places whose bytes, over all texts, are about ``SLAB_BYTES``; ``sizes``
    has the number of texts that reach each place."""
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(sizes):
        done = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, done + SLAB_BYTES, side="right")), begin + 1)
        yield begin, end
        begin = end


def text_bits(odds: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The bits that the mixture needs for each text and its end.

    All texts are read side by side, a byte at a time. Each of a byte's bits has weights of
    its own, so that the eight updates of a byte don't touch each other and are made at once.
    """
    block = Block(texts)
    lengths = np.array([len(t) + 1 for t in texts])
    longest_first = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(texts), np.int64)
    rank[longest_first] = np.arange(len(texts))
    # Bytes by place, and at each place the longest text first.
    reach = np.bincount(lengths - 1, minlength=lengths.max())[::-1].cumsum()[::-1]
    offsets = np.append(0, np.cumsum(reach))
    at = np.empty(offsets[-1], block.place.dtype)
    at[offsets.astype(at.dtype)[block.place] + rank.astype(at.dtype)[block.text]] = np.arange(offsets[-1], dtype=at.dtype)

    bits = np.zeros(len(texts))
    # Inputs and weights share the learning rate, so that a step needn't apply it.
    scale = np.float32(math.sqrt(LEARNING))
    weights = np.full((CONTEXTS, len(texts), 8), FIRST_WEIGHT / scale, np.float32)
    halves = odds * (scale / 2)
    for begin, end in _slabs(reach):
        own = at[offsets[begin] : offsets[end]]
        byte, contexts = block.byte[own], [c[own] for c in block.contexts]
        # Log odds, halved, of the value that came: a high sum is a good prediction.
        inputs = np.empty((CONTEXTS, len(own), 8), np.float32)
        for i, bit in enumerate(_BITS):
            sign = (byte >> np.uint32(bit) & np.uint32(1)).astype(np.float32) * 2 - 1
            for c, context in enumerate(contexts):
                np.multiply(halves[c].take(_slots(context, byte, bit)), sign, out=inputs[c, :, i])
        mixed = np.empty((len(own), 8), np.float32)
        edges = (offsets[begin : end + 1] - offsets[begin]).tolist()
        for first, last in zip(edges[:-1], edges[1:]):
            x, w = inputs[:, first:last], weights[:, : last - first]
            wrong = np.tanh(np.einsum("ctb,ctb->tb", x, w, out=mixed[first:last]))
            np.subtract(1, wrong, out=wrong)  # twice the probability of the other value
            w += x * wrong
        needed = (np.log1p(np.exp(-2 * np.clip(mixed, -SUREST / 2, SUREST / 2))) / math.log(2)).sum(axis=1, dtype=np.float64)
        bits += np.bincount(block.text[own], needed, len(texts))
    return bits


def _bits_of(odds: np.ndarray, batches: list[pa.Array]) -> Iterator[pa.Array]:
    """:func:`text_bits` of each batch. Texts of like length are read together, as reading
    takes as many steps as the longest has bytes."""
    texts = pa.chunked_array([batch.cast(pa.large_binary()) for batch in batches], pa.large_binary())
    order = np.argsort(pc.binary_length(texts).fill_null(0).to_numpy(), kind="stable")[::-1]
    bits = np.zeros(len(texts))
    done = 0
    for block in _blocks(texts[i] for i in order.tolist()):
        bits[order[done : done + len(block)]] = text_bits(odds, block)
        done += len(block)
    for own in np.split(bits, np.cumsum([len(batch) for batch in batches])[:-1]):
        yield pa.array(own, pa.float64())


def score_mixture(docs: DataFrame, odds: np.ndarray, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the log10 probability of each whole text, and ``bits_per_byte``.

    A-Z are read as lower case. Null and empty texts consist of their end only."""
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(odds)

    def bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= SORTED_BYTES:
                yield from _bits_of(model.value, waiting)
                waiting, size = [], 0
        if waiting:
            yield from _bits_of(model.value, waiting)

    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    return (
        docs.withColumn("_bits", F.arrow_udf(bits, "double")(text_col))
        .withColumns({"score": F.col("_bits") * -math.log10(2), "bits_per_byte": F.col("_bits") / size})
        .drop("_bits")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [words.hashes for words in hash_words(batch.column(0), lower=True)]
        words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def score_words(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base line scores by word counts: id, n_tokens, n_known, train_tokens, base_score.

    Tokens are the lower-case words of a text and one end. A token with count c among
    the N tokens of ``training``, V of them distinct, has probability
    (c + 1) / (N + V + 1); base_score sums their log10. Ids must be unique."""
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    counts = training.select(text_col).mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    texts = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    n, distinct = total.n + texts, total.words + (texts > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["word"].to_numpy())
    frequent = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy()[order], top["n"].to_numpy()[order]))
    parts = pa.struct([("n_words", pa.int64()), ("n_frequent", pa.int64()), ("logs", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, counts = frequent.value
        for batch in batches:
            columns = [[], [], [], [0], [np.zeros(0, np.int64)]]
            for block in hash_words(batch, lower=True):
                own = block.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                known = words[place] == own if len(words) else np.zeros(len(own), bool)
                logs = np.where(known, np.log10(counts[place] + 1.0), 0) if len(words) else np.zeros(len(own))
                edges = np.concatenate([[0], block.ends])
                sums = [np.concatenate([[0], np.cumsum(x)])[edges] for x in (known, logs)]
                columns[0].append(np.diff(edges))
                columns[1].append(np.diff(sums[0]))
                columns[2].append(np.diff(sums[1]))
                columns[3].append(np.diff(edges) - np.diff(sums[0]))
                columns[4].append(own[~known])
            a, b, c, sizes, rare = (np.concatenate([np.atleast_1d(x) for x in (col or [[]])]) for col in columns)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(rare))
            arrays = [pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), pa.array(c.astype(float)), lists]
            yield pa.StructArray.from_arrays(arrays, fields=list(parts))

    kind = "struct<n_words:bigint,n_frequent:bigint,logs:double,rare:array<bigint>>"
    looked_up = docs.select(F.col(id_col).alias("id"), F.arrow_udf(look_up, kind)(text_col).alias("found"))
    rare = (
        looked_up.select("id", F.explode("found.rare").alias("word"))
        .join(counts, "word")
        .groupBy("id")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    zero = F.lit(0)
    tokens = F.col("found.n_words") + 1
    return looked_up.join(rare, "id", "left").select(
        "id",
        tokens.alias("n_tokens"),
        (F.col("found.n_frequent") + F.coalesce("n_rare", zero) + int(texts > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (
            F.col("found.logs") + F.coalesce("rare_logs", zero) + math.log10(texts + 1) - tokens * math.log10(n + distinct + 1)
        ).alias("base_score"),
    )
