"""Filter orders against a run of every order over the documents, in several micro-batches."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from made_up import prose
from stridelake.llm.filter_audit import failure_counts, filter_orders

SCHEMA = "doc_id bigint, text string, source string, flags int, key string"


def failed(rows: list[tuple]) -> list[set]:
    """Filters that each row fails, by the plain definitions."""
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({f for f, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text),
            i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows))) if bad})
    return found


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    texts = [prose(1, 60), prose(1, 60), prose(2, 60).upper(), "a\tb\x0bc " * 30, None, "", prose(3, 10) + " #", prose(4, 70), "É" * 40, prose(4, 70)]
    rows = [(900 - 7 * k, texts[k % len(texts)], ["a", "b", None, ""][k % 4], 1, "x") for k in range(60)]
    return rows + [rows[3], rows[7], (None, texts[0], "a", None, None), (None, texts[0], "b", None, None), (rows[7][0], texts[7], "other", None, None)]


def test_every_order_step_and_part(spark, table, tmp_path):
    path = str(tmp_path / "documents")
    for k in range(0, len(table), 11):
        spark.createDataFrame(table[k:k + 11], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    marks = [(r[0], k % 2, int(k % 3 == 0)) for k, r in enumerate(table[:40])]
    labels = spark.createDataFrame(marks + marks[:5] + [(None, 1, 1), (5, None, None)], "doc_id bigint, quality int, toxic int")
    good, toxic = {i for i, g, _ in marks if g}, {i for i, _, t in marks if t}
    found = {(r.part, r.filter_order, r.step): r for r in filter_orders(failure_counts(spark, path, labels, batches=3)).collect()}
    fails = failed(table)
    assert len(found) == 600 * len({r[2] or "" for r in table})
    shapley = {}
    for part in {r[2] or "" for r in table}:
        own = [(r[0], f) for r, f in zip(table, fails) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                r = found[part, order, step]
                assert (r.kept, r.removed, r.redundant, r.unique_fails) == (
                    len(left), len(removed), sum(name in f for _, f in own) - len(removed), sum(f == {name} for _, f in own))
                assert (r.good_lost, r.toxic_lost) == (sum(i in good for i in removed), sum(i in toxic for i in removed))
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in found.items())


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert filter_orders(failure_counts(spark, path, spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))).collect() == []
