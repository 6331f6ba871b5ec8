"""Every stage of the corpus pipeline on odd rows: nulls, empty tables, and columns named like those the stages add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up documents: copies, a near copy, a benchmark item, texts without letters, two languages.
BODY = " ".join(f"word{k} stands near the old stone bridge" for k in range(60))
ITEM = "Which of the seven northern rivers carries the most water in early spring, and why does it do so?"
GERMAN = " ".join(f"das haus nummer {k} und der könig sind nicht bei dem alten turm" for k in range(9))
TEXTS = [
    (1, None, "en"), (2, "", None), (3, "12 + 3", "en"), (4, BODY, "en"), (5, BODY.upper(), "en"), (6, BODY.replace("word30", "other"), "en"),
    (7, f"{BODY[:900]} {ITEM} {BODY[900:1500]}", "en"), (8, GERMAN, "de"), (9, "The king was in the house of that old town.", None),
]
DDL = "doc_id bigint, text string, lang string, Score string, lang_pred int, leaked_items string, ids string, decoded string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "own", 5, "own", "own", "own", "own") for row in TEXTS], DDL)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


KEPT = {
    "language": {4, 5, 6, 7, 8, 9}, "exact copies": {2, 3, 5, 6, 7, 8, 9}, "similar texts": {1, 2, 3, 4, 7, 8, 9},
    "benchmark leaks": {1, 2, 3, 4, 5, 6, 8, 9}, "encoding": set(range(1, 10)),
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_keeps_the_right_rows_and_their_own_columns(spark, docs, tables, name, stage):
    found = stage(spark, docs, tables)
    assert found.columns[: len(docs.columns)] == docs.columns and (name == "encoding" or found.columns == docs.columns)
    rows = found.select(docs.columns).collect()
    assert {r.doc_id for r in rows} == KEPT[name] and len(rows) == len(KEPT[name])
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    assert all(tuple(r) == before[r.doc_id] for r in rows)
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_only_wanted_languages_stay(spark, docs, tables):
    found = corpus_pipeline.keep_known_languages(spark, docs, tables, wanted=["de"])
    assert [r.doc_id for r in found.collect()] == [8]


def test_encoding_names_its_columns_beside_existing_ones(spark, docs, tables):
    found = corpus_pipeline.encode(spark, docs, tables)
    assert found.columns[len(docs.columns) :] == ["ids_", "n_tokens_", "round_trip"]
    assert found.where("round_trip and n_tokens_ = size(ids_)").count() == len(TEXTS)


def test_all_stages_in_a_row(spark, docs, tables):
    docs.select("doc_id", "text", "lang").write.mode("overwrite").parquet(f"{tables}/documents.parquet")
    found = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in found.collect()} == {5, 8, 9} and found.where(F.size("ids") > 0).count() == 3
