"""Removing passages that a document repeats from an earlier one, or from itself.

A word goes when a window of 20 words over it also starts earlier in the corpus. Every
window is filed under its anchor: the run of 8 words in it with the smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share one, so a
document is a short list of anchors, each with its passage: the windows filed under it.

Only passages whose anchor recurs are looked at again. Of equal passages, known by their
digests, only the first is spelled out, as a phrase, and its words are shuffled once, so a
passage copied into many documents is no burden. Phrases meet by anchor; in every task, Aho-Corasick
automata of their windows, each over a bounded number of phrases, find all places
where phrases overlap. What they find is then applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex.llm.hashing import Words, hash_runs, hash_words, mix, odd_numbers

WINDOW = 20
ANCHOR = 8
# Words of phrases in one automaton; phrases with the same anchor stay together.
AUTOMATON_WORDS = 200_000


@dataclass
class Passages:
    """The passages of a block of texts. ``first`` and ``stop`` are words of the block."""

    anchors: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    text: np.ndarray

    def where(self, keep: np.ndarray) -> Passages:
        return Passages(self.anchors[keep], self.first[keep], self.stop[keep], self.text[keep])


def find_passages(words: Words) -> Passages:
    text_of = np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
    inside = np.flatnonzero(text_of[: 1 - WINDOW] == text_of[WINDOW - 1 :])  # windows within one text
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Passages(none.view(np.uint64), none, none, none)
    runs = hash_runs(words.hashes, ANCHOR)
    place = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1).argmin(axis=1)[inside] + inside
    text = text_of[inside]
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(new[1:], len(inside)) - 1
    return Passages(runs[place[new]], inside[new], inside[last] + WINDOW, text[new])


def _lists(counts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *counts])), pa.int32()), values)


def _anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The anchors of each text."""
    for batch in batches:
        counts, anchors = [], [np.zeros(0, np.int64)]
        for words in hash_words(batch, lower=False):
            found = find_passages(words)
            counts.append(np.bincount(found.text, minlength=len(words.ends)))
            anchors.append(found.anchors.view(np.int64))
        yield _lists(counts, pa.array(np.concatenate(anchors)))


_PASSAGE = [("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("size", pa.int32())]
_MOST_WORDS = 2 * WINDOW - ANCHOR  # of a passage
_FACTORS = odd_numbers(_MOST_WORDS, seed=4)


def _digests(hashes: np.ndarray, found: Passages) -> np.ndarray:
    """A hash of all words of each passage."""
    total = np.zeros(len(found.first), np.uint64)
    for i, factor in enumerate(_FACTORS):
        word = np.minimum(found.first + i, len(hashes) - 1)
        total += np.where(found.first + i < found.stop, hashes[word] * factor, np.uint64(0))
    return mix(total)


def _wanted(keys: np.ndarray, found: Passages, listed: pa.ListArray) -> np.ndarray:
    """Whether each passage's key is in its text's list."""
    text = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy())
    own = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(keys + mix(found.text.astype(np.uint64)), own + mix(text.astype(np.uint64)))


def _find_places(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The passages of each text whose anchor is in its list of recurring ones."""
    fields = [pa.field(*f) for f in _PASSAGE]
    for texts, recurring in columns:
        counts, found = [], [np.zeros((4, 0), np.int64)]
        for words in hash_words(texts, lower=False):
            own = find_passages(words)
            own = own.where(_wanted(own.anchors, own, recurring.slice(words.first, len(words.ends))))
            counts.append(np.bincount(own.text, minlength=len(words.ends)))
            begin = np.concatenate([[0], words.ends])[own.text]
            digests = _digests(words.hashes, own).view(np.int64)
            found.append(np.stack([own.anchors.view(np.int64), digests, own.first - begin, own.stop - own.first]))
        arrays = [pa.array(x, f.type) for x, f in zip(np.hstack(found), fields)]
        yield _lists(counts, pa.StructArray.from_arrays(arrays, fields=fields))


def _find_phrases(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The passages of each text whose digest is in its list, each at its first place in
    the text and with its words, joined by one space."""
    fields = [pa.field(*f) for f in _PASSAGE] + [pa.field("phrase", pa.string())]
    for texts, digests in columns:
        counts, found, phrases = [], [np.zeros((4, 0), np.int64)], []
        for words in hash_words(texts, lower=False):
            own = find_passages(words)
            keys = _digests(words.hashes, own)
            first = np.zeros(len(keys), bool)
            first[np.unique(keys + mix(own.text.astype(np.uint64)), return_index=True)[1]] = True
            first &= _wanted(keys, own, digests.slice(words.first, len(words.ends)))
            own, keys = own.where(first), keys[first]
            counts.append(np.bincount(own.text, minlength=len(words.ends)))
            begin = np.concatenate([[0], words.ends])[own.text]
            found.append(np.stack([own.anchors.view(np.int64), keys.view(np.int64), own.first - begin, own.stop - own.first]))
            raw = words.data.tobytes()
            spans = zip(words.starts[own.first].tolist(), words.stops[own.stop - 1].tolist())
            phrases += [b" ".join(raw[a:b].split()) for a, b in spans]
        arrays = [pa.array(x, f.type) for x, f in zip(np.hstack(found), fields)]
        arrays.append(pa.array(phrases, pa.binary()).cast(pa.string()))
        yield _lists(counts, pa.StructArray.from_arrays(arrays, fields=fields))


def _spell(number: int) -> str:
    """A word's number as three letters; a first letter is never a later one, so that
    matches can only start at words."""
    return chr(0x100 + (number >> 12)) + chr(0x800 + (number >> 6) % 64) + chr(0x800 + number % 64)


def _overlaps(phrases: list[tuple[int, int, int, int, str]]) -> Iterator[list[int]]:
    """For phrases (anchor, digest, document, start, words): which of their windows
    start earlier elsewhere, counted from the phrase's first word at its first place."""
    spelling: dict[str, str] = {}
    first: dict[str, tuple[int, int]] = {}
    recurring: set[str] = set()
    spelled = []
    for _, _, doc, start, text in phrases:
        line = "".join([spelling.get(w) or spelling.setdefault(w, _spell(len(spelling))) for w in text.split(" ")])
        spelled.append(line)
        for i in range(len(line) // 3 - WINDOW + 1):
            window, place = line[3 * i : 3 * (i + WINDOW)], (doc, start + i)
            if known := first.get(window):
                recurring.add(window)
            if not known or place < known:
                first[window] = place
    automaton = ahocorasick.Automaton()
    for window in recurring:
        automaton.add_word(window, first[window])
    if recurring:
        automaton.make_automaton()
    for (_, _, doc, start, _), line in zip(phrases, spelled):
        places = ((last // 3 - WINDOW + 1, earliest) for last, earliest in automaton.iter(line)) if recurring else ()
        yield [i for i, earliest in places if earliest < (doc, start + i)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs automata over phrases that arrive sorted by anchor, digest and start. Rows with
    equal ids may bring a phrase more than once; its first place counts."""
    phrases, size, anchor, digest = [], 0, None, None

    def found() -> pa.RecordBatch:
        anchors, digests, docs, starts, _ = zip(*phrases)
        columns = [pa.array(x, pa.int64()) for x in (anchors, digests, docs)]
        columns += [pa.array(starts, pa.int32()), pa.array(_overlaps(phrases), pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "first_id", "first_start", "repeats"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] == (anchor, digest):
                continue
            if row[0] != anchor and size >= AUTOMATON_WORDS:
                yield found()
                phrases, size = [], 0
            anchor, digest = row[:2]
            phrases.append(row[:5])
            size += row[5]
    if phrases:
        yield found()


def _without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text's words outside the given (start, end) ranges, and their numbers."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
    for texts, ranges in columns:
        rows = []
        for text, removed in zip(texts.to_pylist(), ranges.to_pylist()):
            words = (text or "").encode().split()
            kept = np.ones(len(words), bool)
            for r in removed or ():
                kept[r["start"] : r["end"]] = False
            left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept_text": b" ".join(left).decode()})
        yield pa.array(rows, kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed and kept_text (the kept words
    joined by one space).

    Words stand between ASCII white space and are compared unchanged. Documents are in
    the order of their ids, which must be whole numbers; a row without an id is left
    as it is, and rows with equal id and text are treated alike. Texts of fewer than 20
    words, null ones among them, lose nothing. Windows are judged on the input, not on
    what is left of it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    same_anchor = Window.partitionBy("anchor").orderBy("id")
    recurring = (
        texts.select("id", F.explode(F.arrow_udf(_anchors, "array<bigint>")("text")).alias("anchor"))
        .withColumns({"before": F.lag("id").over(same_anchor), "after": F.lead("id").over(same_anchor)})
        .where("before IS NOT NULL OR after IS NOT NULL")
        .groupBy("id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    suspects = texts.join(recurring, "id")
    kind = "anchor:bigint,digest:bigint,start:int,size:int"
    places = suspects.select("id", F.inline(F.arrow_udf(_find_places, f"array<struct<{kind}>>")("text", "anchors")))
    first = places.groupBy("anchor", "digest").agg(F.min("id").alias("id"))
    spelled = texts.join(first.groupBy("id").agg(F.collect_list("digest").alias("digests")), "id")
    phrases = spelled.select("id", F.inline(F.arrow_udf(_find_phrases, f"array<struct<{kind},phrase:string>>")("text", "digests")))
    repeats = (
        phrases.select("anchor", "digest", "id", "start", "phrase", "size")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest", "start")
        .mapInArrow(_search, "anchor bigint, digest bigint, first_id bigint, first_start int, repeats array<int>")
    )
    at_first = (F.col("id") == F.col("first_id")) & (F.col("start") == F.col("first_start"))
    whole = F.array(F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    windows = F.transform(
        "repeats", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + WINDOW).alias("end"))
    )
    removed = (
        places.join(repeats, ["anchor", "digest"])
        .select("id", F.when(at_first, windows).otherwise(whole).alias("ranges"))
        .where(F.size("ranges") > 0)
        .groupBy("id")
        .agg(F.flatten(F.collect_list("ranges")).alias("removed"))
    )
    kind = "struct<n_words:bigint,n_removed:bigint,kept_text:string>"

    def left(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").alias(id_col), F.arrow_udf(_without, kind)("text", "removed").alias("left")).select(id_col, "left.*")

    # The texts are shuffled by id once, for this join and for the ones above.
    without_id = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast("long").alias("id"), F.col(text_col).alias("text"))
    nothing = F.lit(None).cast("array<struct<start:int,end:int>>")
    return left(texts.join(removed, "id", "left")).unionByName(left(without_id.withColumn("removed", nothing)))
