"""Every stage of the corpus pipeline on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    """Odd documents, made-up prose with copies, and columns named like what the stages add."""
    rng = random.Random(1)
    prose = [" ".join(rng.choice(["some", "words", "of", "a", "plain", "text", "and", "more"]) + str(rng.randrange(40)) for _ in range(120)) for _ in range(30)]
    rows = [(100 + i, t, "abc"[i % 3], "en", "x") for i, t in enumerate(prose + prose[:10])]
    made = spark.createDataFrame(rows, odd_documents.schema)
    return odd_documents.union(made).selectExpr("*", "'c' AS copies", "7L AS copy_of_document", "'d' AS component_id", "'w' AS words")


def test_stages_keep_columns_and_rows(spark, documents, tmp_path):
    items = [(1, documents.where("doc_id = 115").first().text[:200])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == documents.dtypes, name
        kept[name] = [r.doc_id for r in docs.collect()]
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
    assert None in kept["language"] and not {0, 1, 2} & set(kept["language"])  # null, empty and blank texts
    assert set(kept["near_duplicates"]) & set(range(100, 140)) == set(range(100, 130))
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {115}
    assert set(kept["mixing"]) <= set(kept["decontamination"]) and len(kept["mixing"]) > 20
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i in kept["mixing"] if i is not None)
