"""The corpus pipeline on a small table folder."""

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001)
        assert after.dtypes == docs.dtypes
        assert 0 < after.count() <= before.count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, sf0001)
    assert packed.select("doc_id").distinct().count() == before.count() < docs.count()


def test_stages_on_odd_rows(spark, tmp_path):
    """Made-up rows: nulls, repeated rows and ids, and columns with the operators' own names."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    one, two, item = text(80), text(80), text(12)
    rows = [(None, one), (None, one), (5, one), (5, one), (7, two), (7, one), (None, two), (8, None), (8, None), (None, ""),
            (9, f"{text(30)} {item} {text(30)}"), (None, f"{item} {text(40)}"), (3, f"what is it {text(40)}")]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows],
                                 "doc_id long, text string, text_hash int, dropped_lines int, component_id string")
    spark.createDataFrame([(1, item), (2, "what is it"), (3, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.dtypes == docs.dtypes
        kept[name] = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert kept["quality classifier"] == kept["line dedup"] == sorted(rows, key=str)
    assert kept["near duplicates"] == sorted([(5, one), (7, two), *rows[7:]], key=str)
    assert kept["benchmark decontamination"] == sorted([*rows[:10], rows[12]], key=str)
