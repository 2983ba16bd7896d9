"""Completions for every prefix."""

from __future__ import annotations

from collections import defaultdict

from tests.conftest import data_dir
from zilex.functions.romanize import romanize_text
from zilex.operators.suggest import suggestions
from zilex.sources import tables


def plain(documents, table, most=10):
    matches = defaultdict(set)
    for doc_id, name, counts in documents:
        for text in (name, romanize_text(name, table)):
            for end in range(1, len(text) + 1):
                matches[text[:end]].add((-counts, doc_id))
    return {(prefix, i + 1, doc_id, -counts) for prefix, found in matches.items() for i, (counts, doc_id) in enumerate(sorted(found)[:most])}


def frames(spark, documents, readings):
    return (
        spark.createDataFrame(documents, "doc_id string, name string, counts long"),
        spark.createDataFrame(readings, "ch string, readings array<string>"),
    )


def test_stored_index_equals_plain_version(spark):
    readings = tables.read_readings(spark, data_dir("sf0.01"))
    documents = tables.read_lexicon_index(spark, data_dir("sf0.01"))
    table = {r.ch: r.readings[0] for r in readings.collect() if r.readings}
    want = plain([(r.doc_id, r.name, r.counts) for r in documents.collect()], table)
    got = suggestions(documents, readings).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_ties_shared_prefixes_and_characters_without_reading(spark):
    readings = [("红", ["hong"]), ("洪", ["hong"]), ("茶", ["cha", "ta"]), ("无", None), ("五", [])]
    documents = [("b", "红茶", 5), ("a", "红茶", 5), ("c", "洪", 9), ("d", "无五", 1), ("e", "h o", 2), ("f", "", 7), ("😀", "红", 5), ("＀", "红", 5)]
    got = suggestions(*frames(spark, documents, readings), most=4).collect()
    assert set(map(tuple, got)) == plain(documents, {"红": "hong", "洪": "hong", "茶": "cha"}, most=4)
    assert [r.doc_id for r in sorted(got) if r.prefix == "hong"] == ["c", "a", "b", "＀"]
    assert [r.doc_id for r in sorted(got) if r.prefix == "无"] == ["d"]


def test_a_common_prefix_is_cut_before_the_exchange(spark):
    """Thousands of words begin with one letter; each task sends on its ten best only."""
    readings = [(chr(c), ["hong"]) for c in range(0x4E00, 0x5600)]
    documents = [(chr(c), chr(c), c) for c in range(0x4E00, 0x5600)]
    found = suggestions(*frames(spark, documents, readings))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.rindex("hashpartitioning(prefix") < plan.rindex("WindowGroupLimit")
    assert [r.doc_id for r in sorted(found.where("prefix = 'h'").collect())] == [chr(0x55FF - i) for i in range(10)]
