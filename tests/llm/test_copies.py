"""Repeated text, near-copies and components against plain brute-force versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash

from made_up import prose
from stridelake.llm.components import components
from stridelake.llm.near_copies import links, near, near_copies, one_of_each
from stridelake.llm.repeats import CROWD, WINDOW, _find_anchors, _settle, repeated_text, window_buckets


def removed(rows) -> dict:
    """Bytes to remove by id, from a set of all earlier strings."""
    seen, out = set(), {}
    for key, text in sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - WINDOW + 1):
            if data[i:i + WINDOW] in seen:
                gone[i:i + WINDOW] = True
            seen.add(data[i:i + WINDOW])
        out[None if key == -1 else key] = int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    return out


def test_repeated_text_equals_brute_force(docs, rows):
    found = repeated_text(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == removed(rows)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


def test_passage_with_many_surroundings_is_dealt_out(spark, docs, rows):
    found = repeated_text(docs, crowd=1).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == removed(rows)
    # More texts share the passage than one task compares.
    passage, n = prose(1, 30), CROWD + 500
    ends = np.random.default_rng(3).integers(97, 123, (n, 240)).astype(np.uint8)
    texts = [(k, e[:120].tobytes().decode() + passage + e[120:].tobytes().decode()) for k, e in enumerate(ends)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), pa.array([0] * n, pa.int32()), pa.array([t for _, t in texts])], ["doc", "body", "text"])
    settled = pa.Table.from_batches(_settle(CROWD)(_find_anchors(1)([batch]))).to_pandas()
    together = settled[settled.gram.notna() & ~settled.crowded]
    assert settled.crowded.any() and (together.groupby("gram").size() <= CROWD).all()
    found = repeated_text(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == removed(texts)


def test_buckets_hold_equal_strings():
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[1500:1900] = text[200:600]
    strings = [text[i:i + WINDOW].tobytes() for i in range(len(text) - WINDOW + 1)]
    pairs = set(zip(strings, window_buckets(text).tolist()))
    assert len(pairs) == len(set(strings)) == len({b for _, b in pairs})


def expected_components(rows) -> dict:
    prints = {}
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints if k is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    return {k: (f"{p:016x}", group.get(k)) for k, p in prints.items()}


def test_near_copies_equal_brute_force(docs, rows):
    found = near_copies(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected_components(rows)


def test_one_row_stays_of_each_group(spark, docs, rows):
    groups = expected_components(rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(k if c is None else c) for k, (_, c) in groups.items()})
    # One id for two texts, of which one is a copy; copies without an id; a text that only rows without an id have.
    a, b, c = prose(21, 80), prose(22, 80), prose(23, 80)
    odd = [(1, a), (2, a), (2, b), (None, a), (None, b), (None, c), (None, c), (3, b), (3, b), (4, prose(24, 80))]
    kept = one_of_each(spark.createDataFrame(odd, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, b), (None, c), odd[-1]]))


def test_crowded_buckets_are_split_and_lose_no_link(spark):
    rng = np.random.default_rng(9)
    centres = rng.integers(0, 1 << 32, 3000, dtype=np.uint64)  # all agree on the upper half of their bits
    near_ones = centres ^ (np.uint64(1) << rng.integers(0, 32, 3000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64))
    prints = np.unique(np.concatenate((centres, near_ones))).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "print bigint")
    whole, split = (sorted(map(tuple, components(links(table, 3, crowd)).collect())) for crowd in (1 << 20, 100))
    assert len(whole) >= 2900 and split == whole


def test_dense_prints_join_without_all_pairs():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    prints = np.unique(centre ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)))
    u, v = near(prints, 3)
    assert len(u) < len(prints)
    assert (np.bitwise_count(u ^ v) <= 8).all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(chain, "u bigint, v bigint")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


def test_empty_tables(none):
    assert repeated_text(none).collect() == near_copies(none).collect() == one_of_each(none).collect() == []
