"""Vector codes against plain k-means over all entries, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stridelake.llm.vector_codes import SCALE, decode_vectors, encode_vectors, fit_codebooks, nearest, whole_vectors, with_label_error

SCHEMA = "vec_id bigint, embedding array<float>, label int, v string, code int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    return [(i, rng.normal(i % 3, 0.3, 16).astype(np.float32).tolist(), [None, 1, 2][i % 3], "x", 0) for i in range(300, 0, -1)]


def test_nearest_equals_a_look_at_every_entry():
    rng = np.random.default_rng(1)
    for spread in (2, 50, 1 << 24):
        points, entries = rng.integers(-spread, spread, (500, 5)), rng.integers(-spread, spread, (16, 5))
        far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        index, distance = nearest(points, entries)
        assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_codes_equal_plain_k_means(spark, vectors):
    odd = [(0, None, 1, None, None), (-1, [1.0] * 15 + [None], 1, None, None), (-2, [math.nan] * 16, 1, None, None), (-3, [math.inf] + [0.0] * 15, 1, None, None),
           (-4, [1.0] * 12, 2, None, None), (-5, [], 2, None, None), (-6, [1e30] * 16, 2, None, None)]
    steps = whole_vectors(spark.createDataFrame(vectors + odd, SCHEMA).repartition(5))
    books = fit_codebooks(steps)
    kept = sorted(vectors)
    whole = np.array([[math.floor(SCALE * x) for x in v] for _, v, *_ in kept])
    code, error, entries = np.zeros((len(kept), 8), int), np.zeros(len(kept), int), []
    for p in range(8):
        part = whole[:, 2 * p:2 * p + 2]
        book = part[:16].copy()
        for last in [False] * 6 + [True]:
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            near = far.argmin(axis=1)
            if not last:
                book = np.array([part[near == e].sum(axis=0) // (near == e).sum() if (near == e).any() else book[e] for e in range(16)])
        code[:, p], error, entries = near, error + far.min(axis=1), entries + [book]
    found = {r.vec_id: r for r in with_label_error(encode_vectors(steps, books)).collect()}
    assert all((a == b).all() for a, b in zip(books.parts, entries)) and len(found) == len(kept)
    for (i, _, label, *_), c, e in zip(kept, code, error):
        same = sum(int(x) for x, row in zip(error, kept) if row[2] == label)
        assert (found[i].code, found[i].error, found[i].label_error) == ("".join(f"{x:02x}" for x in c), e, same)
    back = {r.vec_id: np.floor(np.array(r.vector) * SCALE) for r in decode_vectors(encode_vectors(steps, books), books).collect()}
    assert all(((back[i] - w) ** 2).sum() == e for (i, *_), w, e in zip(kept, whole, error))


def test_few_repeated_and_no_vectors(spark, vectors):
    few = whole_vectors(spark.createDataFrame([*vectors[:3], vectors[0], (None, *vectors[5][1:])], SCHEMA))
    coded = with_label_error(encode_vectors(few, fit_codebooks(few))).collect()
    assert len(coded) == 5 and sum(r.vec_id == vectors[0][0] for r in coded) == 2
    none = whole_vectors(spark.createDataFrame([], SCHEMA))
    books = fit_codebooks(none)
    assert with_label_error(encode_vectors(none, books)).collect() == [] and decode_vectors(encode_vectors(none, books), books).collect() == []
