"""The whole corpus pipeline on made-up documents, odd rows and empty tables."""

from __future__ import annotations

import re

import corpus_pipeline
import pytest

from made_up import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _run(spark, folder, rows, labels, items) -> list:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


@pytest.fixture(autouse=True)
def _needs_model(piece_model):
    return piece_model


def test_clean_documents_come_through_and_others_go(spark, tmp_path):
    clean = [(k, prose(k, 60), "aa", "web", 1) for k in range(40)]
    poor = [(100 + k, re.sub(" ", " $$ ", prose(500 + k, 60)), "aa", "web", 1) for k in range(40)]
    item = prose(900, 20)
    odd = [(200, clean[3][1], "aa", None, None), (201, None, None, None, None), (202, "", "aa", "web", 0), (203, prose(901, 40) + " " + item, "aa", "web", 1),
           (None, prose(902, 60), "aa", "web", 1)]
    labels = [(k, 1, 0) for k in range(30)] + [(100 + k, 0, 0) for k in range(30)]
    found = _run(spark, tmp_path, clean + poor + odd, labels, [(1, item), (2, None)])
    ids = [r.doc_id for r in found]
    assert sorted(i for i in ids if i is not None) == list(range(40)) and ids.count(None) == 1
    assert all(r.ids and r.restored for r in found)


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, [], [], []) == []
