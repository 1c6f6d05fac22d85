"""The stages of the corpus pipeline on rows that share ids, lack them, or have columns with clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, key string, text_id string, removed_lines string, toxicity string"


def prose(seed: int, count: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghijklmnop", k=made.randint(2, 7))) for _ in range(count))


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(doc_id, text, None if text is None else len(text), "k", "t", "r", f"own {i}") for i, (doc_id, text) in enumerate(rows)], COLUMNS)


@pytest.fixture
def base(spark, tmp_path):
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(result) -> list[tuple]:
    assert result.columns == [column.split()[0] for column in COLUMNS.split(", ")]
    rows = result.collect()
    assert all((r.key, r.text_id, r.removed_lines) == ("k", "t", "r") and r.toxicity.startswith("own") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_one_document_of_each_group_stays(spark, base):
    copied, other, alone = prose(1, 60), prose(2, 60), prose(3, 60)
    near = f"{copied} more"
    rows = [(5, copied), (5, alone), (3, near), (None, copied), (None, other), (None, other), (7, None), (8, ""), (9, "short"), (9, "short")]
    expected = [(3, near), (5, alone), (None, other), (7, None), (8, ""), (9, "short")]
    assert kept(corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), base)) == sorted(expected, key=repr)
    assert kept(corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows).limit(0), base)) == []


def test_documents_with_benchmark_items_go(spark, base):
    rows = [(1, f"{prose(4, 20)} {prose(70, 30)}"), (1, prose(5, 20)), (None, prose(70, 30)), (None, prose(6, 9)), (2, None), (3, "")]
    expected = [rows[1], *rows[3:]]
    assert kept(corpus_pipeline.drop_contaminated(spark, frame(spark, rows), base)) == sorted(expected, key=repr)
    assert kept(corpus_pipeline.drop_contaminated(spark, frame(spark, rows).limit(0), base)) == []


def test_repeated_runs_go_and_leave_no_empty_document(spark, base):
    run = f"{prose(7, 30)}\n{prose(8, 30)}"
    rows = [(1, run), (2, f"own\n{run}"), (2, run), (None, run), (3, None), (4, "")]
    result = corpus_pipeline.drop_repeated_runs(spark, frame(spark, rows), base)
    assert kept(result)[-1] == (4, "") and all(r.n_chars == len(r.text) for r in result.collect() if r.text)
    texts = [text for _, text in kept(result)]
    assert texts.count(run) == 1 and "own" in texts and len(texts) == 4


def test_all_stages_run_on_landed_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = corpus_pipeline.run(spark, odd)
    assert 0 < found.count() < docs.count()
    assert found.filter("n_tokens != size(token_ids)").isEmpty()
