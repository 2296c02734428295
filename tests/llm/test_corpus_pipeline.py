"""Every stage of the corpus pipeline once, over small made-up documents with nulls, repeats and a secret."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import ENGLISH, ROWS, SCHEMA, empty

# A made-up password.
SECRET = "every night two ships leave our harbour for some island and this password: hunter2222 opens a gate at its old pier again"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rows = [*ROWS, (11, SECRET, "en", "c", "x"), (4, ENGLISH, "en", "a", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path)).checkpoint()
        assert documents.columns == [part.split()[0] for part in SCHEMA.split(", ")]
        kept[name] = sorted((r.doc_id, r.text) for r in documents.collect())
    assert [k for k, _ in kept["quality rules"]] == [4, 4, 5, 6, 7, 11]
    assert [k for k, _ in kept["near copies"]] == [4, 4, 6, 7, 11]
    assert kept["secrets"] == [(k, t.replace("hunter2222", "[removed]")) for k, t in kept["near copies"]]
    assert set(kept["source mix"]) <= set(kept["secrets"]) and kept["source mix"]
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in encoded) == kept["source mix"] and all(r.n_pieces for r in encoded)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_no_documents_give_no_documents(spark, tmp_path):
    empty(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
