"""Repeated passages against every window of every document."""

import random
import re

from tests.conftest import data_dir
from zilex.llm.repeated_phrases import remove_repeats


def expected(rows):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        result[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def found(docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}


def test_made_up_passages(spark):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(500)}" for _ in range(n)]

    shared = [words(n) for n in (19, 20, 21, 60, 200)]
    rows = [(1, None), (2, ""), (3, "a " * 70), (4, " ".join(shared[3])), (5, " ".join(shared[3])), (6, "a b\tc\nd")]
    for i in range(60):
        parts = [words(rng.randrange(40)) + rng.choice(shared)[rng.randrange(3) :] for _ in range(rng.randrange(1, 4))]
        rows.append((100 - i, " ".join(w for part in parts for w in part)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == expected(rows)
    assert found(docs.limit(0)) == {}


def test_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    assert found(docs) == expected([tuple(r) for r in docs.collect()])


def test_words_of_phrases_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "phrase" in line]


def test_rows_with_equal_ids(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, passage), (1, passage), (2, passage + " after"), (3, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert removed == [(1, 40, 0), (1, 40, 0), (2, 41, 40), (3, 2, 0)]
