"""The corpus pipeline on repeats, quotes and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from payledger.llm.queries import read

WORDS = ["".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=6)) for n in range(900)]


def written(path, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_a_repeated_text_comes_out_once(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(600)]
    again, redelivered, no_id, alone = (" ".join(rng.sample(words, 80)) for _ in range(4))
    rows = [(1, again), (1, again), (2, again), (3, redelivered), (3, redelivered), (None, no_id), (None, no_id),
            (4, alone), (None, alone), (5, "short"), (5, "another text")]
    tables = {
        "documents": spark.createDataFrame([(n, text, len(text)) for n, text in rows], "doc_id long, text string, n_chars long"),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    assert sorted((r["doc_id"] or 0) for r in out) == [0, 1, 3, 4, 5, 5]


def test_a_text_quoted_whole_in_another_stays_once(spark, tmp_path):
    """Document 1 is quoted by 2 among other words, 4 quotes 3 although 3 comes later in the order of 9 and 3."""
    rng = random.Random(8)
    quoted, late = (rng.sample(WORDS, 100) for _ in range(2))
    around = [rng.sample(WORDS, 200) for _ in range(4)]
    docs = {1: quoted, 2: around[0] + quoted + around[1], 3: around[2] + late + around[3], 9: late}
    tables = written(
        tmp_path,
        documents=spark.createDataFrame([(n, " ".join(words), 1) for n, words in docs.items()], "doc_id long, text string, n_chars int"),
    )
    kept = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, read(spark, tables, "documents"), tables).collect()}
    assert sorted(kept) == [1, 2, 3]  # 9 stands whole in 3
    assert kept[1]["text"].split() == quoted and kept[3]["text"].split() == docs[3]
    assert kept[2]["text"].split() == around[0] + around[1] and kept[2]["n_chars"] == len(kept[2]["text"])


def test_a_document_with_a_passage_of_many_benchmark_items_is_left_out(spark, tmp_path):
    """All 40 items begin with the same 30 words; document 1 has these, 2 only five of them."""
    rng = random.Random(3)
    shared = rng.sample(WORDS, 30)
    items = [(str(n), " ".join(shared + rng.sample(WORDS, 20))) for n in range(40)]
    docs = [(1, " ".join(rng.sample(WORDS, 50) + shared)), (2, " ".join(rng.sample(WORDS, 50) + shared[:5])), (3, None)]
    tables = written(
        tmp_path,
        documents=spark.createDataFrame(docs, "doc_id long, text string"),
        benchmark=spark.createDataFrame(items, "item_id string, text string"),
    )
    kept = corpus_pipeline.drop_benchmark_leaks(spark, read(spark, tables, "documents"), tables)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_an_edited_item_that_begins_like_many_others_is_left_out(spark, tmp_path):
    """All 40 items begin with the same six words; document 1 copies one of them with three letters changed, 2 only has these words."""
    rng = random.Random(3)
    shared = rng.sample(WORDS, 6)
    items = [(str(n), " ".join(shared + rng.sample(WORDS, 4))) for n in range(40)]
    copy = list(items[7][1])
    copy[45] = copy[52] = copy[61] = "0"
    docs = [(1, "".join(copy)), (2, " ".join(shared + rng.sample(WORDS, 50)))]
    tables = written(
        tmp_path,
        documents=spark.createDataFrame(docs, "doc_id long, text string"),
        benchmark=spark.createDataFrame(items, "item_id string, text string"),
    )
    kept = corpus_pipeline.drop_benchmark_leaks(spark, read(spark, tables, "documents"), tables)
    assert [r["doc_id"] for r in kept.collect()] == [2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_any_columns(spark, tmp_path, name, stage):
    shape = "doc_id long, text string, row_key string, toxicity string, leaks int, n_words string, `n removed` int, rest int"
    long = " ".join(f"w{n}" for n in range(40_000))
    rows = [(1, None), (2, ""), (3, " \n"), (None, None), (None, "alone"), (4, "one two"), (5, "three"), (6, long)]
    docs = spark.createDataFrame([(*row, "k", "t", 3, "w", 5, 7) for row in rows], shape)
    tables = written(
        tmp_path,
        labels=spark.createDataFrame([(1, 0), (None, None)], "doc_id long, toxic int"),
        benchmark=spark.createDataFrame([(None, None), (1, "")], "item_id long, text string"),
    )
    found = stage(spark, docs, tables)
    if name == "packing":
        assert found.where("start = 0").count() == len(rows)
        assert stage(spark, docs.where("false"), tables).count() == 0
        return
    assert found.columns == docs.columns and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    order = lambda some: sorted(map(tuple, some.collect()), key=str)
    assert order(found) == order(docs)
    assert stage(spark, docs.where("false"), tables).count() == 0
