"""Numbered lines of text files."""

from __future__ import annotations

import os

import pytest
from zilex.sources.text_files import read_lines

FILES = {
    "ends.txt": (b"a\nb\r\nc\rd", ["a", "b", "c", "d"]),
    "final break.txt": (b"a\n\n \n", ["a", "", " "]),
    "mark+1.txt": ("\ufeff红 茶\n\ufeff酒\n".encode(), ["红 茶", "\ufeff酒"]),
    "two marks.txt": ("\ufeff\ufeff红".encode(), ["\ufeff红"]),
    "kept%20.txt": ("\t x　 y \u0085\n".encode(), ["\t x　 y \u0085"]),
    "empty.txt": (b"", []),
    "below/one.txt": (b"\r\r\n\n", ["", "", ""]),
}


def rows(lines):
    return sorted((r.file_name, r.line_no, r.value) for r in lines.collect())


@pytest.fixture()
def folder(scratch):
    os.makedirs(f"{scratch}/text/below")
    for name, (content, _) in FILES.items():
        with open(f"{scratch}/text/{name}", "wb") as f:
            f.write(content)
    return f"{scratch}/text"


def test_line_ends_marks_and_names(spark, folder):
    want = [(f"file:{folder}/{name}", i, line) for name, (_, lines) in FILES.items() for i, line in enumerate(lines, 1)]
    assert rows(read_lines(spark, folder)) == sorted(want)


def test_a_file_read_in_many_splits(spark, scratch):
    """Splits of 1 KB cut lines, characters and line ends anywhere."""
    os.makedirs(f"{scratch}/text")
    lines = [f"{i} " + "红茶" * (i % 40) for i in range(3000)]
    for name, end in (("a", "\n"), ("b", "\r\n"), ("c", "\r")):
        with open(f"{scratch}/text/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(end.join(lines))
    settings = {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        read = read_lines(spark, f"{scratch}/text")
        assert read.rdd.getNumPartitions() > 1
        got = rows(read)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(i, value) for _, i, value in got] == list(enumerate(lines, 1)) * 3
