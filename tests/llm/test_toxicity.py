"""Toxic passages against all stretches tried out, and probabilities on unseen texts. All insults are made up."""

from __future__ import annotations

import random

import numpy as np

from made_up import prose
from stridelake.llm import toxicity as T
from stridelake.llm.hashing import all_words

INSULTS = ["grobnik", "Flumpf", "snarkel"]


def maximal(scores: list[float]) -> list[tuple[int, int]]:
    """Splits at the best stretch again and again: the definition of maximal stretches."""
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    best = max(((sums[b] - sums[a], a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return maximal(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in maximal(scores[b:])]


def test_all_maximal_stretches_are_found():
    rng = random.Random(3)
    for _ in range(400):
        scores = [rng.choice([-1.7, -0.6, 0.9, 2.3]) + rng.random() / 64 for _ in range(rng.randint(0, 25))]
        found = T.best_passages(np.array(scores))
        assert [(a, b) for a, b, _ in found] == maximal(scores)
        assert all(abs(s - sum(scores[a:b])) < 1e-9 for a, b, s in found)


def test_words_hash_alike_wherever_they_lie():
    text, long = "één grobnik zin, grobnik", "ab " * 900
    def words(*texts):
        data = [t.encode() for t in texts]
        whole, at = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
        rows, hashes, *_ = all_words(whole, at, T.letters)
        return [hashes[rows == k].tolist() for k in range(len(texts))]
    alone = words(text)[0]
    assert alone[1] == alone[3] and len(set(alone)) == 3
    assert words(long, text, text) == [words(long)[0], alone, alone]


def insulting(seed: int) -> str:
    words = prose(seed, 60).split()
    random.Random(seed).shuffle(words)
    return " ".join(words[:30] + random.Random(seed).choices(INSULTS, k=3) + words[30:])


def test_unseen_texts_and_odd_rows(spark, docs, none):
    texts = [(k, insulting(k) if k % 4 == 0 else prose(k, 60), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(texts + texts[:3], "doc_id bigint, text string, toxic int")
    model = T.train(table.where("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    found = {r.doc_id: r for r in T.toxicity(table, model).where("doc_id >= 300").collect()}
    assert sum((found[k].score >= T.TOXIC_FROM) == bool(toxic) for k, _, toxic in texts[300:]) >= 98
    one = found[300].passages[0]
    assert any(w.lower() in {i.lower() for i in INSULTS} for w in texts[300][1].split()[one.first:one.end])
    odd = T.toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if r.doc_id in (10, 20)} == {float(model.probability(np.zeros(1))[0])}
    assert T.toxicity(none, model).collect() == []


def test_labels_of_one_kind_or_none(spark, docs, none):
    labels = spark.createDataFrame([(0, 0), (30, 0), (70, None), (None, 1)], "doc_id bigint, toxic int")
    for marks, top in ((labels, 0.5), (labels.limit(0), 0.01), (labels.withColumn("toxic", 1 - labels.toxic), 1)):
        model = T.train(docs, marks)
        assert all(0 <= r.score <= top for r in T.toxicity(docs, model).collect())
    assert T.toxicity(none, T.train(none, labels)).collect() == []
