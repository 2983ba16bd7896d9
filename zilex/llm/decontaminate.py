"""Finding benchmark questions and answers inside documents.

Texts are reduced to lower-case words. A benchmark item counts as present where 13 of
its consecutive words occur in a document (all of them, if it has fewer). Each item is
cut into blocks of 7 words, so that every run of 13 words holds a whole block; the
blocks of all items form one Aho-Corasick automaton, whose size is that of the items'
text. A document is scanned once, and every block found is extended to the left and
right as far as the item's words go on.

The items are broadcast in shards of bounded size; a benchmark larger than one shard
takes one scan for each shard.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex.llm.sizes import limit_batches

WINDOW = 13
SHARD_CHARS = 8_000_000
# A document is contaminated when one word in this many is part of a benchmark item.
WORDS_PER_HIT = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns other ASCII characters that belong to no word into spaces;
# the bytes of characters beyond ASCII stay.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_HITS = "struct<n_words:bigint,spans:array<struct<item_id:string,first_word:int,end_word:int,start:int,end:int>>>"


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split()


def _line(words: list[bytes]) -> str:
    """Words in spaces, with one character for every byte, as the automaton reads them."""
    return f" {b' '.join(words).decode('latin-1')} "


@lru_cache(maxsize=4)
def _automaton(items: tuple[tuple[str, str], ...], window: int):
    """Automaton over the items' blocks, whose values are (item, first word) pairs."""
    places = defaultdict(list)
    item_words = []
    size = (window + 1) // 2
    for at, (_, text) in enumerate(items):
        words = _words(text)
        item_words.append(words)
        if len(words) < window:
            blocks = [(0, len(words))] if words else []
        else:
            blocks = [(i, i + size) for i in range(0, len(words) - size + 1, size)]
        for first, end in blocks:
            places[_line(words[first:end])].append((at, first, end - first))
    found = ahocorasick.Automaton()
    for block, where in places.items():
        found.add_word(block, where)
    if places:
        found.make_automaton()
    return found, item_words


def _runs(words: list[bytes], items: tuple[tuple[str, str], ...], window: int) -> set[tuple[int, int, int]]:
    """(item, first word, end word) of every maximal shared run that is long enough."""
    automaton, item_words = _automaton(items, window)
    if not words or not len(automaton):
        return set()
    starts: list[int] = []
    reached: dict[tuple[int, int], int] = {}
    runs = set()
    for last, where in automaton.iter(_line(words)):
        if not starts:
            starts = list(accumulate((len(w) + 1 for w in words), initial=1))
        end = bisect_left(starts, last + 1)
        for at, first, size in where:
            item = item_words[at]
            here = end - size
            diagonal = (at, here - first)
            if reached.get(diagonal, -1) >= end:
                continue
            left = right = 0
            while left < min(here, first) and words[here - left - 1] == item[first - left - 1]:
                left += 1
            while end + right < len(words) and first + size + right < len(item) and words[end + right] == item[first + size + right]:
                right += 1
            reached[diagonal] = end + right
            if left + size + right >= min(window, len(item)):
                runs.add((at, here - left, end + right))
    return runs


def _scanner(items, window: int):
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                text = text.as_py() or ""
                words = _words(text)
                runs = _runs(words, items.value, window)
                places = [m.span() for m in _WORD.finditer(text)] if runs else []
                spans = [
                    {
                        "item_id": items.value[at][0],
                        "first_word": first,
                        "end_word": end,
                        "start": places[first][0],
                        "end": places[end - 1][1],
                    }
                    for at, first, end in sorted(runs)
                ]
                rows.append({"n_words": len(words), "spans": spans})
            yield pa.array(rows, _ARROW_HITS)

    return F.arrow_udf(scan, _HITS)


_ARROW_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [
                        ("item_id", pa.string()),
                        ("first_word", pa.int32()),
                        ("end_word", pa.int32()),
                        ("start", pa.int32()),
                        ("end", pa.int32()),
                    ]
                )
            ),
        ),
    ]
)


def _shards(benchmark: DataFrame, item_col: str, text_col: str, shard_chars: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in shards of about ``shard_chars`` characters; one shard is held at a time."""
    rows = benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(text_col).isNotNull())
    shard, size = [], 0
    for item_id, text in rows.toLocalIterator():
        shard.append((item_id or "", text))
        size += len(text)
        if size >= shard_chars:
            yield tuple(shard)
            shard, size = [], 0
    if shard:
        yield tuple(shard)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Adds n_words, n_hit, benchmark_spans, items and contaminated to ``docs``.

    benchmark_spans lists each shared run with its item, its words (first_word to
    end_word) and its characters in the unchanged text (start to end); ends are
    exclusive. n_hit counts words inside any run, once each; items holds the items
    found, sorted as strings. A document is contaminated when at least one word in 20
    is hit. Null and empty texts have no words and are clean. A null item text is
    ignored, a null item id reads as an empty string, and repeated items are all named.
    Without items every document is clean.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shards = _shards(benchmark, item_col, item_text_col, shard_chars)
    scanned = docs
    found = []
    for items in shards:
        found.append(f"_benchmark_shard_{len(found)}")
        scanned = scanned.withColumn(found[-1], _scanner(spark.sparkContext.broadcast(items), window)(text_col))
    if not found:
        found.append("_benchmark_shard_0")
        scanned = scanned.withColumn(found[-1], _scanner(spark.sparkContext.broadcast(()), window)(text_col))
    spans = F.concat(*(F.col(c)["spans"] for c in found))
    hit_words = F.array_distinct(
        F.flatten(F.transform("benchmark_spans", lambda s: F.sequence(s["first_word"], s["end_word"] - 1)))
    )
    return (
        scanned.withColumns({"n_words": F.col(found[0])["n_words"], "benchmark_spans": spans})
        .drop(*found)
        .withColumns(
            {
                "n_hit": F.size(hit_words).cast("long"),
                "items": F.array_sort(F.array_distinct(F.transform("benchmark_spans", lambda s: s["item_id"]))),
            }
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))
    )
