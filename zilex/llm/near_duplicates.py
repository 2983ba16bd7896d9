"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets with a similarity of at least 0.8 share tokens early in a common order of all
tokens, so only a prefix of each set is compared. Prefixes adapt to their cost: where a
document's prefix holds frequent tokens, it is lengthened, and then a partner has to
share several tokens of it before the pair is verified. Rare tokens come first in the
common order.

Documents with equal sets are one node throughout. Large groups of near copies never
form all their pairs: every node is first verified against the first node under each
of its tokens, and afterwards only pairs that these links have not joined are formed.
Of those, a short sketch of each whole set rules out nearly all that are not similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex.llm.components import connected_components
from zilex.llm.hashing import hash_runs, hash_words
from zilex.llm.sizes import limit_batches, small_side
from zilex.session import checkpoint_root

SHINGLE_WORDS = 5
# Tokens whose frequency is known to every task; others count as rare. The bound
# changes the order of tokens and so the cost, never the result.
KNOWN_FREQUENT = 200_000
# Tokens counted together, and how many times one must be among them to be reported.
COUNTED_TOGETHER = 2_000_000
FREQUENT_TOGETHER = 8
# Shared tokens that a prefix may ask for at most.
MOST_SHARED = 32
# Cost of verifying a pair, in tokens compared.
VERIFY_COST = 200
# 64-bit values in a set's sketch. Sets of up to about a thousand tokens are told apart well.
SKETCH_SIZE = 8


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's set of word shingles, as sorted 64-bit hashes. A text with fewer
    words has one shingle of all of them; one without words has none."""
    for words in hash_words(texts, lower=True):
        runs = hash_runs(words.hashes, size)
        for begin, end in words.slices():
            few = end - begin < size
            own = np.sort(hash_runs(words.hashes[begin:end], end - begin) if few else runs[begin : end - size + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            yield own[fresh]


def least_overlap(n: int) -> int:
    """Tokens that a set of ``n`` shares with any set at least 0.8 similar."""
    return (4 * n + 4) // 5


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of tokens in each of 512 groups of hashes, as
    bits. For every bit that differs between two sketches, one of the sets has a token
    that the other lacks."""
    bits = 64 * SKETCH_SIZE
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


@dataclass
class Frequencies:
    """Frequent tokens in ascending order, with how many documents hold each."""

    tokens: np.ndarray
    counts: np.ndarray

    def prefix(self, shingles: np.ndarray) -> tuple[int, np.ndarray]:
        """How many tokens a partner must share, and the prefix in which it must."""
        n = len(shingles)
        if not n:
            return 1, shingles
        least = n - least_overlap(n) + 1
        place = np.searchsorted(self.tokens, shingles)
        known = np.zeros(n, bool)
        inside = place < len(self.tokens)
        known[inside] = self.tokens[place[inside]] == shingles[inside]
        if n - known.sum() >= least:
            return 1, shingles[~known][:least]
        frequency = np.ones(n, np.int64)
        frequency[known] = self.counts[place[known]]
        order = np.lexsort((shingles, frequency))
        compared = np.cumsum(frequency[order])
        choices = range(1, min(MOST_SHARED, least_overlap(n)) + 1)
        shared = min(choices, key=lambda s: compared[least + s - 2] * (1 + VERIFY_COST / s))
        return shared, shingles[order[: least + shared - 1]]


def often_together(texts: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens that many sets among each few million tokens hold, and how many sets do."""
    tokens, size = np.empty(COUNTED_TOGETHER, np.uint64), 0

    def often() -> tuple[np.ndarray, np.ndarray]:
        own = tokens[:size]
        own.sort()
        later = FREQUENT_TOGETHER - 1
        found = np.unique(own[later:][own[later:] == own[: max(size - later, 0)]])
        return found, np.searchsorted(own, found, "right") - np.searchsorted(own, found)

    for batch in texts:
        for shingles in shingle_sets(batch):
            while len(shingles):
                part = shingles[: len(tokens) - size]
                tokens[size : size + len(part)] = part
                size += len(part)
                shingles = shingles[len(part) :]
                if size == len(tokens):
                    yield often()
                    size = 0
    yield often()


def _frequencies(docs: DataFrame, text_col: str) -> Frequencies:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in often_together(batch.column(0) for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    top = (
        docs.select(text_col)
        .mapInArrow(count, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
        .limit(KNOWN_FREQUENT)
        .toArrow()
    )
    tokens = top["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return Frequencies(tokens[order], top["n"].to_numpy()[order])


def _describe(docs: DataFrame, id_col: str, text_col: str, frequencies=None) -> DataFrame:
    """id, n_shingles and digest of each document's set; with its prefix on demand."""
    kind = "n_shingles:bigint,digest:binary"
    fields = [("n_shingles", pa.int64()), ("digest", pa.binary())]
    if frequencies:
        kind += ",shared:int,prefix:array<bigint>"
        fields += [("shared", pa.int32()), ("prefix", pa.list_(pa.int64()))]

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns: list[list] = [[] for _ in fields]
            for shingles in shingle_sets(batch):
                columns[0].append(len(shingles))
                columns[1].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if frequencies:
                    shared, prefix = frequencies.value.prefix(shingles)
                    columns[2].append(shared)
                    columns[3].append(prefix.view(np.int64))
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, fields)]
            yield pa.StructArray.from_arrays(arrays, fields=[pa.field(*f) for f in fields])

    described = F.arrow_udf(describe, f"struct<{kind}>")
    return docs.select(F.col(id_col).alias("id"), described(text_col).alias("set")).select("id", "set.*")


def _verify(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs (a, b) whose documents' whole sets are at least 0.8 similar."""

    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            yield pa.array(
                [
                    100 * (both := len(np.intersect1d(a, b, assume_unique=True))) >= 80 * (len(a) + len(b) - both)
                    for a, b in zip(shingle_sets(left), shingle_sets(right))
                ],
                pa.bool_(),
            )

    pairs = pairs.checkpoint()
    wanted = small_side(pairs.select("a").union(pairs.select("b")).distinct())
    texts = docs.select(F.col(id_col).alias("a"), F.col(text_col).alias("text_a")).join(wanted, "a")
    return (
        pairs.join(texts, "a")
        .join(texts.toDF("b", "text_b"), "b")
        .where(F.arrow_udf(similar, "boolean")("text_a", "text_b"))
        .select("a", "b")
    )


def _sketches(nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(node, n, sketch) for the whole sets of the given nodes."""
    kind = pa.struct([("n", pa.int64()), ("sketch", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([{"n": len(s), "sketch": sketch(s)} for s in shingle_sets(batch)], kind)

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).join(small_side(nodes), "node")
    described = F.arrow_udf(describe, "struct<n:bigint,sketch:array<bigint>>")
    return texts.select("node", described("text").alias("set")).select("node", "set.*").distinct()


def _postings(nodes: DataFrame) -> DataFrame:
    """(token, node, n, shared, own, rest, beyond) for the prefix tokens that several nodes hold.

    rest counts the node's tokens after this one in the common order, beyond those after
    its prefix. own counts its prefix tokens that no other prefix holds. Another set may
    still hold them after its prefix, so own only ranks nodes and never rules out a pair."""
    under_token = Window.partitionBy("token").orderBy("node")
    postings = (
        nodes.select("node", "n_shingles", "shared", F.size("prefix").alias("n_prefix"), F.posexplode("prefix").alias("place", "token"))
        .withColumns({"before": F.lag("node").over(under_token), "after": F.lead("node").over(under_token)})
        .where("before IS NOT NULL OR after IS NOT NULL")
        .drop("before", "after")
        .checkpoint()
    )
    own = postings.groupBy("node").agg((F.first("n_prefix") - F.count("*")).alias("own"))
    return postings.join(own, "node").selectExpr(
        "token", "node", "n_shingles AS n", "shared", "own", "n_shingles - place - 1 AS rest", "n_shingles - n_prefix AS beyond"
    )


# Sets of n_a and n_b tokens are 0.8 similar from 4/9 of their sum in common. Up to a
# token that both hold, they share at most what the one with fewer tokens has there, and
# likewise after it.
_POSSIBLE = "9 * (least(n_a - rest_a, n_b - rest_b) + least(rest_a, rest_b)) >= 4 * (n_a + n_b)"
# Up to where the first of two prefixes ends, all common tokens are in both and thus
# found; after it, that prefix's set has only the tokens beyond its prefix.
_ENOUGH = "9 * (found + beyond) >= 4 * total"
# The tokens that only one of two similar sets holds are at most 1/9 of their sum.
_ALIKE = f"9 * ({' + '.join(f'bit_count(sketch_a[{i}] ^ sketch_b[{i}])' for i in range(SKETCH_SIZE))}) <= n_a + n_b"


def _link_to_first(postings: DataFrame) -> DataFrame:
    """Pairs of each node with the first one under each of its tokens: the one with
    the fewest tokens of its own, to which most of a group of near copies is similar.
    Pairs missed here, as another node is the first under some of their tokens, are left
    to _unjoined_pairs."""
    under_token = Window.partitionBy("token").orderBy("own", "node")
    columns = ["node", "n", "rest", "beyond"]
    first = F.first(F.struct(*columns)).over(under_token)
    return (
        postings.select(*(F.col(c).alias(f"{c}_b") for c in columns), first.alias("first"))
        .select(*(F.col(f"first.{c}").alias(f"{c}_a") for c in columns), *(f"{c}_b" for c in columns))
        .where(f"node_a != node_b AND {_POSSIBLE}")
        .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .agg(
            F.count("*").alias("found"),
            F.first(F.greatest("beyond_a", "beyond_b")).alias("beyond"),
            F.first(F.col("n_a") + F.col("n_b")).alias("total"),
        )
        .where(_ENOUGH)
        .select("a", "b")
    )


def _unjoined_pairs(postings: DataFrame, components: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All pairs in different components that share enough prefix tokens, could share
    enough of all tokens even if everything after the last of those were common, and
    whose sketches are alike."""
    placed = postings.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(split.where("low < high").select("token"), "token").checkpoint()
    placed = placed.join(_sketches(placed.select("node").distinct(), docs, id_col, text_col), ["node", "n"])
    columns = ["node", "n", "shared", "rest", "beyond", "component", "sketch"]
    left, right = (placed.select("token", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    return (
        left.join(right, "token")
        .where(f"component_a < component_b AND {_POSSIBLE} AND {_ALIKE}")
        .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .agg(
            F.count("*").alias("found"),
            F.first(F.least("shared_a", "shared_b")).alias("least"),
            F.least(F.min("rest_a"), F.min("rest_b")).alias("rest"),
            F.first(F.greatest("beyond_a", "beyond_b")).alias("beyond"),
            F.first(F.col("n_a") + F.col("n_b")).alias("total"),
        )
        .where(f"found >= least AND 9 * (found + rest) >= 4 * total AND {_ENOUGH}")
        .select("a", "b")
    )


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component, the smallest id that links
    lead to, its own included.

    Two documents link when their sets of 5-word shingles have a Jaccard similarity of
    0.8 or more; A-Z count as lower case. Documents without words, null texts among
    them, link with nothing, nor do rows without an id. Rows that share an id count as one
    document with several texts. Empty tables give no rows.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text_col))
    nodes = (
        _describe(docs, id_col, text_col, frequencies)
        .where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.first(F.struct("n_shingles", "shared", "prefix")).alias("set"))
        .select("node", "set.*")
    )
    postings = _postings(nodes).checkpoint()
    links = _verify(_link_to_first(postings), docs, id_col, text_col).checkpoint()
    others = _unjoined_pairs(postings, connected_components(links), docs, id_col, text_col)
    links = links.unionByName(_verify(others, docs, id_col, text_col)).checkpoint()

    described = _describe(docs, id_col, text_col).checkpoint()
    first_of_set = described.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("node"))
    components = first_of_set.join(connected_components(links), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return described.join(components, "digest", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of every group of linked documents."""
    dropped = group_near_duplicates(docs, id_col, text_col).where("component != id").select(F.col("id").alias(id_col))
    return docs.join(small_side(dropped.distinct()), id_col, "left_anti").select(*docs.columns)
