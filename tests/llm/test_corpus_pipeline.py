"""The whole way from documents to token ids."""

import corpus_pipeline
from tests.conftest import data_dir
from zilex.llm.decontaminate import find_benchmark_text

# Result columns of the stages' operators, which documents may have for themselves.
TAKEN = ("score", "predicted", "kept", "keep_id", "text_sha256", "n_words", "items", "component")


def test_stages_keep_the_documents_own_columns(spark, scratch):
    tables = {name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    documents = tables["documents"].selectExpr("*", *(f"concat('{name} of ', doc_id) AS {name}" for name in TAKEN))
    # Each document occurs once more, and one is a benchmark item.
    copies = documents.selectExpr("doc_id + 1000000 AS doc_id", "* EXCEPT (doc_id)")
    item = tables["benchmark"].where("length(text) > 100").limit(1).selectExpr("text AS item_text")
    planted = documents.limit(1).crossJoin(item).selectExpr("* EXCEPT (text, item_text)", "item_text AS text").selectExpr("-1L AS doc_id", "* EXCEPT (doc_id)")
    documents.unionByName(copies).unionByName(planted).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")

    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == [*documents.columns, "token_ids"]
    rows = kept.collect()
    assert len(rows) > 50 and len({r.text for r in rows}) == len(rows)
    assert all(r.doc_id >= 1_000_000 for r in rows)
    assert all(r[name] == f"{name} of {r.doc_id - 1_000_000}" for r in rows for name in TAKEN)
    assert all(len(r.token_ids) > 0 for r in rows if r.text and r.text.strip())
    assert find_benchmark_text(kept.select("doc_id", "text"), tables["benchmark"]).where("contaminated").isEmpty()
