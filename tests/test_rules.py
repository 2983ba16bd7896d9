"""Small hand-checked cases for the counting, ranking, word and index rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zilex.operators import catalog, frequency, words
from zilex.functions.romanize import char_readings
from zilex.plans import lexicon_jobs
from zilex.sources import tables

# A tiny catalogue, made up for the test: plain names, ASCII noise, punctuation,
# a name without Han, a repeated character, a name shared by two categories, a
# one-character name, an out-of-range and a missing category, a null name and
# another record type.
SMALL_GOODS = [
    (1, "红茶", 1, "100203"),
    (2, "红花茶500g", 1, "100203"),
    (3, "花茶（香）", 1, "100203"),
    (4, "ABC-123", 1, "100203"),
    (5, "红红花茶", 1, "100203"),
    (6, "红茶", 2, "100203"),
    (7, "酒", 2, "100203"),
    (8, "茶酒", 46, "100203"),
    (9, "香茶", None, "100203"),
    (10, None, 1, "100203"),
    (11, "绿茶", 1, "100204"),
]

# Readings of the characters used here (made up for the test, toneless).
SMALL_READINGS = [
    ("红", ["hong"]),
    ("茶", ["cha"]),
    ("花", ["hua"]),
    ("香", ["xiang"]),
    ("酒", ["jiu"]),
    ("明", ["ming"]),
    ("天", ["tian"]),
    ("绿", ["lu:", "lu"]),
]


@pytest.fixture(scope="module")
def items(spark):
    goods = spark.createDataFrame(SMALL_GOODS, "goods_id long, item_name string, goods_category long, dict_type string")
    return catalog.with_clean_name(catalog.catalog_items(goods))


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(SMALL_READINGS, "ch string, readings array<string>")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def ranked(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(F.desc("counts"), "name").collect()]


def test_global_top_counts_every_category(items):
    top = frequency.top_k(frequency.char_counts(items), ())
    assert ranked(top, "name", "counts") == [("茶", 7), ("红", 5), ("花", 3), ("酒", 2), ("香", 2)]


def test_ties_break_by_code_point(items):
    top = frequency.top_k(frequency.char_counts(items), (), k=4)
    assert ranked(top, "name", "counts") == [("茶", 7), ("红", 5), ("花", 3), ("酒", 2)]


def test_category_top_and_empty_token_slot(items):
    counts = frequency.char_counts_by_category(items)
    top = frequency.top_k(counts, ["goods_category"])
    assert ranked(top.where("goods_category = 1"), "name", "counts") == [("红", 4), ("茶", 4), ("花", 3), ("香", 1)]
    assert ranked(top.where("goods_category = 2"), "name", "counts") == [("红", 1), ("茶", 1), ("酒", 1)]
    cut = frequency.top_k(counts, ["goods_category"], k=4)
    assert ranked(cut.where("goods_category = 1"), "name", "counts") == [("红", 4), ("茶", 4), ("花", 3)]
    kept = frequency.top_k(counts, ["goods_category"], k=4, empty_takes_slot=False)
    assert len(kept.where("goods_category = 1").collect()) == 4


def test_positions_index_the_cleaned_name(items):
    glob = frequency.top_k(frequency.position_counts(items), ["position"])
    assert ranked(glob.where("position = 2"), "name", "counts") == [("茶", 4), ("红", 1), ("花", 1), ("酒", 1)]
    by_cat = frequency.top_k(frequency.position_counts_by_category(items), ["goods_category", "position"])
    one = by_cat.where("goods_category = 1")
    assert ranked(one.where("position = 2"), "name", "counts") == [("茶", 2), ("红", 1), ("花", 1)]
    assert ranked(one.where("position = 3"), "name", "counts") == [("花", 1), ("茶", 1), ("香", 1)]
    assert ranked(one.where("position = 4"), "name", "counts") == [("茶", 1)]
    k1 = frequency.top_k(frequency.position_counts_by_category(items), ["goods_category", "position"], k=1)
    assert k1.where("goods_category = 1 AND position = 4").count() == 0


def test_frequency_tables_in_one_pass_match_the_single_tables(items):
    tables = frequency.frequency_tables(items)
    glob = frequency.top_k(frequency.char_counts(items), ())
    assert rows(tables.where("goods_category = 0 AND position = 0"), "name", "counts") == rows(glob, "name", "counts")
    cat = frequency.top_k(frequency.char_counts_by_category(items), ["goods_category"])
    assert rows(tables.where("goods_category > 0 AND position = 0"), "goods_category", "name", "counts") == rows(
        cat, "goods_category", "name", "counts"
    )


def _category_words(items, min_count):
    top = frequency.top_k(frequency.char_counts_by_category(items), ["goods_category"])
    pos = frequency.top_k(frequency.position_counts_by_category(items), ["goods_category", "position"])
    return words.category_words(top, pos, min_count=min_count, partitions=2)


def test_threshold_applies_to_appended_characters_only(items):
    w = _category_words(items, 2).where("goods_category = 1")
    assert ranked(w.where("name_len = 2"), "name", "counts") == [("红茶", 6), ("花茶", 5), ("香茶", 3)]
    assert w.where("name_len > 2").count() == 0


def test_words_with_no_threshold(items):
    w = _category_words(items, 1)
    one = w.where("goods_category = 1")
    assert one.where("name_len = 2").count() == 9
    assert one.where("name_len = 3").count() == 14
    assert ranked(one.where("name_len = 4"), "name", "counts") == [("红花香茶", 7), ("花红香茶", 6), ("香红花茶", 4)]
    assert ranked(w.where("goods_category = 2 AND name_len = 2"), "name", "counts") == [("红茶", 2), ("酒茶", 2)]


def test_global_words_are_permutations(items):
    top = frequency.top_k(frequency.char_counts(items), ())
    w = words.global_words(top, partitions=3)
    stats = {r["name_len"]: (r["n"], r["s"]) for r in w.groupBy("name_len").agg(F.count("*").alias("n"), F.sum("counts").alias("s")).collect()}
    assert stats == {2: (20, 152), 3: (60, 684), 4: (120, 1824)}
    chars = F.split("name", "")
    assert w.where(F.size(F.array_distinct(chars)) != F.size(chars)).count() == 0


@pytest.mark.parametrize("lengths", [(3,), (4,), (2, 4)])
def test_any_lengths_alone(items, lengths):
    """Longer words are built through shorter ones, which are not asked for."""
    top = frequency.top_k(frequency.char_counts(items), ())
    every = words.global_words(top)
    assert rows(words.global_words(top, lengths), "name", "counts") == rows(every.where(F.length("name").isin(*lengths)), "name", "counts")
    by_category = frequency.top_k(frequency.char_counts_by_category(items), ["goods_category"])
    by_position = frequency.top_k(frequency.position_counts_by_category(items), ["goods_category", "position"])
    every = words.category_words(by_category, by_position, min_count=1)
    some = words.category_words(by_category, by_position, lengths, min_count=1)
    columns = ("goods_category", "name", "counts", "name_len")
    assert rows(some, *columns) == rows(every.where(F.col("name_len").isin(*lengths)), *columns)


@pytest.mark.parametrize("codes", [{1: 1, 2: 2}, {1: 63, 2: 200}])
def test_one_document_per_word_for_any_category_codes(spark, scratch, codes):
    """Codes above 62 don't fit the words' own record of their categories."""
    goods = [(i, name, codes.get(c, c), kind, None, None) for i, name, c, kind in SMALL_GOODS]
    spark.createDataFrame(goods, tables.GOODS).write.parquet(f"{scratch}/goods.parquet")
    readings = spark.createDataFrame(SMALL_READINGS, tables.READINGS)
    readings.write.parquet(f"{scratch}/readings.parquet")
    build = lexicon_jobs.run_build(spark, scratch, min_count=1, lengths=(2, 3), categories=tuple(codes.values()))
    made = {}
    for r in sorted(lexicon_jobs.read_words(spark, build).collect()):
        made[r.name] = (r.goods_category, r.counts)
    documents = lexicon_jobs.final_documents(spark, build, readings).collect()
    assert len(documents) == len(made)
    assert {d.name: (d.goodsCategory, d.counts) for d in documents} == made
    assert {c for c, _ in made.values()} == {0, *codes.values()}
    assert next(d.pinYin for d in documents if d.name == "红茶") == "hongcha"


def test_extension_keeps_best_score_and_drops_repeats(spark):
    left = spark.createDataFrame([(1, "红", 1), (1, "红花", 5)], "goods_category long, name string, counts long")
    right = spark.createDataFrame([(1, "花茶", 10), (1, "茶", 10)], "goods_category long, name string, counts long")
    got = words.extend_dedup(left, right)
    assert rows(got, "name", "counts") == [("红花茶", 15), ("红茶", 11)]


def test_char_readings_skip_missing_and_empty(spark):
    table = spark.createDataFrame(
        [("红", ["hong"]), ("茶", None), ("花", []), ("绿", ["lu:", "lu"])], "ch string, readings array<string>"
    )
    assert rows(char_readings(table, "upper"), "ch", "reading") == [("红", "HONG"), ("绿", "LU:")]


def _beam_by_hand(rows, max_len, beam, k, min_count):
    """Plain-Python beam search over the small catalogue, to compare the job with."""
    import re
    from collections import Counter

    clean = {}
    for _gid, name, cat, dtype in rows:
        if dtype != "100203" or name is None or cat is None or not 1 <= cat <= 45:
            continue
        clean.setdefault(cat, []).append(re.sub("[^一-龥]", "", name))

    def top(counter):
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        return [(c, n) for c, n in ranked if c != ""]

    out = set()
    for cat, names in clean.items():
        chars = Counter(ch for n in names for ch in (list(n) or [""]))
        kept = top(chars)
        for p in range(2, max_len + 1):
            pos = [(c, n) for c, n in top(Counter(n[p - 1] if len(n) >= p else "" for n in names)) if n >= min_count]
            cand = [(w + c, s + n) for w, s in kept for c, n in pos if c not in w]
            cand.sort(key=lambda ws: (-ws[1], ws[0]))
            kept = cand[:beam]
            if not kept:
                break
            out.update((cat, w, s, len(w)) for w, s in kept)
    return sorted(out)


@pytest.mark.parametrize("beam", [1, 2, 1000])
def test_beam_matches_plain_model(spark, items, beam):
    from zilex.plans.lexicon_jobs import category_words_beam

    got = category_words_beam(items, max_len=6, beam=beam, min_count=1)
    want = _beam_by_hand(SMALL_GOODS, 6, beam, 50, 1)
    assert rows(got, "goods_category", "name", "counts", "name_len") == want


def test_changes_end_in_the_same_rows_in_any_order(spark):
    goods = spark.createDataFrame([(1, "old"), (1, "old"), (2, "kept"), (2, "kept")], "goods_id long, item_name string")
    first = spark.createDataFrame([(5, 1, "newest"), (3, 3, "added")], "change_no long, goods_id long, item_name string")
    late = spark.createDataFrame([(4, 1, "older"), (6, 3, None)], first.schema)
    wanted = [(1, "newest"), (2, "kept"), (2, "kept"), (3, None)]
    for batches in ([first, late], [late, first], [first, late, first], [first.union(late)]):
        table = goods
        for batch in batches:
            table = catalog.apply_changes(table, batch)
        assert sorted(table.select("goods_id", "item_name").collect(), key=lambda r: r.goods_id) == wanted
