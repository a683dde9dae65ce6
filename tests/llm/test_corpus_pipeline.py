"""Stages of the corpus pipeline: odd ids, and columns with names that stages use themselves."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_one_row_stays_of_each_near_duplicate_class(spark):
    # Invented texts; ids are left out or repeated on purpose.
    rows = [(None, "one lone text without id"), (None, "two rows without any id"), (None, "two rows without any id")]
    rows += [(3, "the same row three times")] * 3 + [(5, "the same row three times")]
    rows += [(None, "some rows have an id"), (8, "some rows have an id"), (9, "Some rows have an id"), (3, "other text under that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter({rows[0], rows[1], rows[3], rows[8], rows[10]})


def test_stages_keep_the_callers_columns(spark, tmp_path):
    """Extra columns may have any name, also one that a stage uses itself."""
    good = " ".join(f"word{i}" for i in range(60))
    # Invented texts; the password is made up.
    texts = [good, " ".join(f"item{i}" for i in range(65)) + " password=abcdef123456", None, " ".join(f"other{i}" for i in range(70))]
    extra = ["quality", "row_key", "kind", "component_id", "score", "spans"]
    rows = [(i, text, "en", "web", len(text or ""), *[f"{name}{i}" for name in extra]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in extra))
    spark.createDataFrame([(0, 1, 0), (1, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {"toxicity": {0, 1, 2, 3}, "quality": {0, 1, 3}, "near_duplicates": {0, 1, 2, 3}, "secrets": {0, 1, 2, 3}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema == docs.schema, name
        found = {row.doc_id: row for row in found.collect()}
        assert set(found) == kept[name]
        assert all(row[column] == f"{column}{i}" for i, row in found.items() for column in extra), name
    assert "abcdef123456" not in found[1].text and found[1].n_chars == len(found[1].text)
    assert {row.doc_id for row in corpus_pipeline.pack(spark, docs, "").collect()} == {0, 1, 2, 3}
