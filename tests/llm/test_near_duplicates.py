"""Near-duplicate groups against all pairs computed one by one."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from zilex.llm.components import connected_components
from zilex.llm.near_duplicates import (
    COUNTED_TOGETHER,
    drop_near_duplicates,
    group_near_duplicates,
    often_together,
    sketch,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    by_size = sorted(sets, key=lambda i: len(sets[i]))
    for x, a in enumerate(by_size):
        for b in by_size[x + 1 :]:
            if 4 * len(sets[b]) > 5 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found_groups(docs):
    return {r.id: (r.n_shingles, r.component) for r in group_near_duplicates(docs).collect()}


def edited_copies():
    """Made-up texts: copies with a few words replaced, and unrelated ones."""
    rng = random.Random(5)
    rows = []
    for base in range(6):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 60, 150]))]
        for edits in [0, 0, 1, 1, 2, 3, 4, 6] * 3:
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 1000, " ".join(copy)))
    return rows + [(5001, None), (5002, ""), (5003, " \n"), (5004, "one two"), (5005, "ONE  two"), (5006, "two one"), (5007, "a b c d e")]


def test_groups_equal_those_of_all_pairs(spark):
    rows = edited_copies()
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == expected_groups(rows)


def lengthened_copies():
    """Made-up texts: copies that have words of their own at the end, or lack some."""
    rng = random.Random(7)
    rows = []
    for base in range(8):
        words = [f"w{base}_{i}" for i in range(rng.choice([94, 60, 150]) if base else 94)]
        rows.append((len(rows), " ".join(words)))
        for copy in range(9):
            more = 10 if base == 0 else rng.randrange(len(words) // 4)
            own = [f"x{base}_{copy}_{i}" for i in range(more)]
            cut = rng.randrange(len(words) // 5) if base % 2 else 0
            rows.append((len(rows), " ".join(words[: len(words) - cut] + own)))
    return rows


def test_texts_of_different_length_are_linked(spark):
    rows = lengthened_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert found_groups(docs) == expected_groups(rows)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_groups_of_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
    assert found_groups(docs) == expected_groups([tuple(r) for r in docs.collect()])


def test_sketches_rule_out_unlike_sets_only():
    rng = np.random.default_rng(3)

    def apart(own, common):  # the sketches of two sets, each with so many own tokens
        tokens = rng.integers(0, 2**64, 2 * own + common, dtype=np.uint64)
        differing = np.bitwise_count((sketch(tokens[own:]) ^ sketch(tokens[: own + common])).view(np.uint64))
        return differing.sum()

    for common in (0, 5, 135, 450):
        assert all(apart(own, common) <= 2 * own for own in range(1, 300, 7))
    assert 9 * apart(40, 110) > 2 * 150  # similar by 0.58
    assert 9 * apart(100, 400) > 2 * 500  # by 0.67


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", "x"), (1, "A b c d e f g", "y"), (2, "other words entirely here now", "z"), (4, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_frequent_tokens_are_counted_without_a_second_copy():
    common = " ".join(f"c{i}" for i in range(14))
    batches = [pa.array([f"{common} " + " ".join(f"w{n}x{i}" for i in range(10_000))]) for n in range(190)]
    tracemalloc.start()
    counted = [counts.tolist() for _, counts in often_together(iter(batches))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == [[190] * 10]
    assert peak < 1.75 * 8 * COUNTED_TOGETHER
