"""Dictionary token splitting and romanization rules."""

from __future__ import annotations

import pytest

from zilex.functions.romanize import register_pinyin, romanize, romanize_text
from zilex.operators import dictionary

# Readings made up for the test.
READINGS = [("明", ["ming"]), ("天", ["tian"]), ("红", ["hong"]), ("茶", ["cha"]), ("一", ["yi"]), ("了", ["le"])]

ROMANIZATION_CASES = [
    ("明天", "upper", "", "MINGTIAN"),
    ("明天", "lower", "", "mingtian"),
    ("明天", "capitalized", " ", "Ming Tian"),
    ("A明b", "lower", "-", "Aming-b"),
    ("红茶5g", "upper", "", "HONGCHA5g"),
    ("明 ", "lower", "-", "ming-"),
    ("（茶）", "lower", "-", "（cha-）"),
    ("\t茶\t", "lower", "", "cha"),
    (None, "lower", "-", ""),
    ("", "upper", "", ""),
    ("  ", "capitalized", " ", ""),
    ("😀茶", "lower", "-", "😀cha"),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(READINGS, "ch string, readings array<string>")


@pytest.mark.parametrize("text,style,sep,expected", ROMANIZATION_CASES)
def test_romanize_table_job(spark, readings, text, style, sep, expected):
    df = spark.createDataFrame([(1, text)], "id long, s string")
    got = romanize(df, "s", readings, "id", style, sep).collect()
    assert [r["pin_yin"] for r in got] == [expected]


@pytest.mark.parametrize("text,style,sep,expected", ROMANIZATION_CASES)
def test_romanize_helper(text, style, sep, expected):
    table = {ch: r[0] for ch, r in READINGS}
    assert romanize_text(text, table, style, sep) == expected


def test_sql_function_matches_table_job(spark, readings):
    names = [(i, t) for i, (t, *_rest) in enumerate(ROMANIZATION_CASES)]
    df = spark.createDataFrame(names, "id long, s string")
    register_pinyin(spark, readings)
    df.createOrReplaceTempView("names")
    via_sql = {r["id"]: r["p"] for r in spark.sql("SELECT id, pinYin(s) AS p FROM names").collect()}
    via_job = {r["id"]: r["pin_yin"] for r in romanize(df, "s", readings, "id").collect()}
    assert via_sql == via_job


def test_dictionary_tokens_follow_single_space_split(spark):
    # Dictionary lines made up for the test: a byte-order mark, leading,
    # doubled and trailing spaces, an empty line and a line of spaces.
    lines = spark.createDataFrame(
        [
            ("a.txt", 1, "\ufeff一 了 了 "),
            ("a.txt", 2, " 茶  酒"),
            ("a.txt", 3, ""),
            ("a.txt", 4, "   "),
            ("b.txt", 1, "茶\t酒\u3000一"),
        ],
        "file_name string, line_no long, value string",
    )
    toks = [(r["line_no"], r["file_name"], r["name"]) for r in dictionary.tokens(lines).collect()]
    by_line = {}
    for line, f, name in toks:
        by_line.setdefault((f, line), []).append(name)
    assert by_line[("a.txt", 1)] == ["一", "了", "了"]
    assert by_line[("a.txt", 2)] == ["", "茶", "", "酒"]
    assert by_line[("a.txt", 3)] == [""]
    assert ("a.txt", 4) not in by_line
    assert by_line[("b.txt", 1)] == ["茶\t酒\u3000一"]
    counts = {r["name"]: r["counts"] for r in dictionary.token_counts(lines).collect()}
    assert counts[""] == 3 and counts["了"] == 2
    profile = {r["file_name"]: r.asDict() for r in dictionary.file_profile(lines).collect()}
    assert profile["a.txt"]["tokens"] == 8 and profile["a.txt"]["empty_tokens"] == 3 and profile["a.txt"]["bom"]
    assert profile["b.txt"]["bom"] is False


def test_romanizing_moves_no_rows(spark):
    readings = spark.createDataFrame([("红", ["hong"]), ("茶", ["cha"])], "ch string, readings array<string>")
    names = spark.createDataFrame([(1, " 红茶5g"), (2, None), (3, "红茶")], "id long, s string")
    got = romanize(names, "s", readings, "id", "capitalized", " ")
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: r["pin_yin"] for r in got.collect()} == {1: "Hong Cha 5g", 2: "", 3: "Hong Cha"}
