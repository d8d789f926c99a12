"""Removal of text that is an exact copy of earlier text, down to the byte.

Every 100-byte string that also starts earlier in the corpus is removed, so a
passage shared by many documents stays only where it occurs first.

A suffix array over the whole corpus needs a row for each byte. Here only
*anchors* travel: in each 100-byte window the 16-gram with the smallest hash.
Equal windows have equal anchors, so windows are compared only within the
bucket of their anchor's 16-gram:

1. Each document is cut into contexts, the text covered by the windows that
   share an anchor (about one in 43 bytes is an anchor). Contexts are sorted
   into 16-gram buckets; a context equal to an earlier one is a copy as a whole.
2. Where a bucket holds several different contexts, their texts are fetched and
   their suffixes sorted by bucket-pointer refinement (``window_buckets``): the
   initial 8-gram buckets are refined by sorting on the bucket numbers of later
   offsets, and each pass sorts by the numbers the last one gave.
3. A 16-gram with very many different contexts would fill one task. Its windows
   are dealt out one by one instead, by a hash of all their bytes.

Copies within one task are settled before the shuffle, so a passage found in a
third of all documents reaches its bucket once from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from stridelake.llm.utf8 import column_bytes, runs
from stridelake.session import materialize

WINDOW = 100
GRAM = 16
#: Anchors gathered in a task before their copies are settled and they are sent on.
FLUSH = 1 << 20
#: Different contexts of one 16-gram that are compared in one task, at most.
CROWD = 1 << 12

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)

_ANCHORS = ("part int, copy boolean, doc array<bigint>, body array<int>, first array<int>, "
            "more array<smallint>, gram array<bigint>, context array<bigint>")
_FOUND = "doc bigint, body int, first int, more smallint, gram bigint, crowded boolean"


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at each position, as one number."""
    return np.ascontiguousarray(np.ndarray((max(len(text) - 7, 0),), ">u8", text, strides=(1,))).astype(np.uint64)


def anchors(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of the documents in ``text``: row, first and last window start, hash of the anchor's 16-gram."""
    none = np.zeros(0, np.int64)
    if len(text) < WINDOW:
        return none, none, none, none
    text = np.ascontiguousarray(text)
    w = _words(text)
    h = w[:-8] * _SPREAD
    h ^= h >> np.uint64(31)
    h = (h + w[8:]) * _OTHER
    h ^= h >> np.uint64(29)
    h *= _SPREAD
    best = (h & _HIGH) | np.arange(len(h), dtype=np.uint64)
    span, want = 1, WINDOW - GRAM + 1
    while span < want:
        step = min(span, want - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), np.maximum(lengths - WINDOW + 1, 0))
    if not len(row):
        return none, none, none, none
    count = np.maximum(lengths - WINDOW + 1, 0)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(count) - count), count)
    owner = best[start] & _LOW
    new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    end = np.concatenate((new[1:], [len(row)])) - 1
    return row[new], start[new], start[end], h[owner[new].astype(np.int64)].view(np.int64)


def _repeats(keys: tuple[np.ndarray, ...], at: np.ndarray) -> np.ndarray:
    """Which rows, taken in the order ``at``, have the keys of the row before."""
    same = np.ones(len(at), bool)
    for k in keys:
        k = k[at]
        same[1:] &= k[1:] == k[:-1]
    same[:1] = False
    return same


def _later(*keys: np.ndarray, order: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sorts by ``keys``, then ``order``; gives the sorted rows and which of them repeat the keys of the row before.

    Rows that agree in everything come from a repeated document and count once.
    """
    at = np.lexsort((*reversed(order), *reversed(keys)))
    at = at[~_repeats((*keys, *order), at)]
    return at, _repeats(keys, at)


def _send(found: list[tuple[np.ndarray, ...]], parts: int) -> pa.RecordBatch:
    """Anchors by target part; those that repeat an earlier one of this task are marked as copies."""
    doc, body, first, more, gram, context = (np.concatenate(x) for x in zip(*found))
    at, copy = _later(gram, context, order=(doc, body, first))
    part = (gram[at].view(np.uint64) >> np.uint64(7)) % np.uint64(parts)
    part[copy] = doc[at][copy].view(np.uint64) % np.uint64(parts)
    group = part.astype(np.int64) * 2 + copy
    by = np.argsort(group, kind="stable")
    at, group = at[by], group[by]
    cut = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    offsets = pa.array(np.append(cut, len(at)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[at])) for x in (doc, body, first, more, gram, context)]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[cut] // 2, pa.int32()), pa.array(group[cut] % 2 == 1), *lists],
        ["part", "copy", "doc", "body", "first", "more", "gram", "context"])


def _find_anchors(parts: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            text, offsets = column_bytes(batch.column("text"))
            doc, body = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "body"))
            for i, j in runs(offsets):
                own = np.ascontiguousarray(text[offsets[i]:offsets[j]])
                row, first, last, gram = anchors(own, offsets[i:j + 1] - offsets[i])
                if not len(row):
                    continue
                view, digest = memoryview(own), xxhash.xxh3_64_intdigest
                context = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), (last + WINDOW).tolist())),
                                      np.uint64, len(row)).view(np.int64)
                base = (offsets[i:j] - offsets[i])[row]
                found.append((doc[i:j][row], body[i:j][row], (first - base).astype(np.int32),
                              (last - first).astype(np.int16), gram, context))
                n += len(row)
                if n >= FLUSH:
                    yield _send(found, parts)
                    found, n = [], 0
        if found:
            yield _send(found, parts)

    return task


def _settle(crowd: int):
    """Per part: ranges of windows that are copies (gram null) and contexts that still need their text compared.

    Contexts are ``crowded`` where more than ``crowd`` different ones share a 16-gram.
    """
    def settled(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, body, first, more, gram, context = (np.concatenate(x) for x in zip(*rows))
        at, copy = _later(gram, context, order=(doc, body, first))
        g = gram[at]
        new = np.concatenate(([True], g[1:] != g[:-1]))
        bucket = np.cumsum(new) - 1
        different = np.bincount(bucket, ~copy)[bucket]
        keep = copy | (different > 1)
        at, copy, crowded = at[keep], copy[keep], (different > crowd)[keep]
        return pa.RecordBatch.from_arrays([*(pa.array(x[at]) for x in (doc, body, first, more)),
                                           pa.array(gram[at], mask=copy), pa.array(crowded & ~copy)],
                                          ["doc", "body", "first", "more", "gram", "crowded"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, []
        for batch in batches:
            columns = [batch.column(k) for k in ("doc", "body", "first", "more", "gram", "context")]
            for k, (p, copy) in enumerate(zip(batch.column("part").to_pylist(), batch.column("copy").to_pylist())):
                own = tuple(c[k].values.to_numpy(zero_copy_only=False) for c in columns)
                if copy:
                    yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in own[:4]), pa.nulls(len(own[0]), pa.int64()), pa.array(np.zeros(len(own[0]), bool))],
                                                     ["doc", "body", "first", "more", "gram", "crowded"])
                    continue
                if p != part and rows:
                    yield settled(rows)
                    rows = []
                part = p
                rows.append(own)
        if rows:
            yield settled(rows)

    return task


def window_buckets(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """For each position the bucket of the ``depth`` bytes that start there; equal strings share a bucket.

    Bucket-pointer refinement: positions start in the buckets of their 8-grams.
    A pass splits each bucket by the bucket numbers found ``span`` bytes later,
    which doubles the compared length; the new numbers serve the next pass.
    Positions alone in their bucket are settled and leave the sort.
    """
    n = len(text) - depth + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    _, bucket = np.unique(_words(text), return_inverse=True)
    span = 8
    while span < depth:
        step = min(span, depth - span)
        key = (bucket[:-step].astype(np.int64) << 32) | bucket[step:]
        open_ = np.flatnonzero((np.bincount(bucket) > 1)[bucket[:-step]])
        values, split = np.unique(key[open_], return_inverse=True)
        bucket = bucket[:-step] + len(values)
        bucket[open_] = split
        _, bucket = np.unique(bucket, return_inverse=True) if span + step < depth else (None, bucket)
        span += step
    return bucket


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = column_bytes(batch.column("text"))
        open_ = batch.column("open")
        row = np.repeat(np.arange(batch.num_rows), open_.value_lengths().to_numpy(zero_copy_only=False))
        first, more, gram = (x.to_numpy(zero_copy_only=False) for x in open_.flatten().flatten())
        data = memoryview(np.ascontiguousarray(text))
        at = offsets[row]
        for i in range(0, len(row), 50_000):
            s = slice(i, i + 50_000)
            cut = [bytes(data[a:b]) for a, b in zip((at + first)[s].tolist(), (at + first + more + WINDOW)[s].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(row[s])) for k in ("doc", "body")),
                 pa.array(first[s]), pa.array(gram[s]), pa.array(cut, pa.binary())],
                ["doc", "body", "first", "gram", "context"])


def _find_windows(parts: int):
    """Sends each window of the open contexts as a context of its own, so that only equal windows meet."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            text, offsets = column_bytes(batch.column("text"))
            doc, body = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "body"))
            open_ = batch.column("open")
            rows = np.repeat(np.arange(batch.num_rows), open_.value_lengths().to_numpy(zero_copy_only=False))
            firsts, more, _ = (x.to_numpy(zero_copy_only=False) for x in open_.flatten().flatten())
            data, digest = memoryview(np.ascontiguousarray(text)), xxhash.xxh3_128_digest
            for i in range(0, len(rows), 5_000):
                count = more[i:i + 5_000].astype(np.int64) + 1
                row = np.repeat(rows[i:i + 5_000], count)
                first = np.repeat(firsts[i:i + 5_000] - (np.cumsum(count) - count), count) + np.arange(len(row))
                hashes = np.frombuffer(b"".join(digest(data[a:a + WINDOW]) for a in (offsets[row] + first).tolist()), np.int64)
                found.append((doc[row], body[row], first.astype(np.int32), np.zeros(len(row), np.int16), hashes[::2], hashes[1::2]))
                n += len(row)
                if n >= FLUSH:
                    yield _send(found, parts)
                    found, n = [], 0
        if found:
            yield _send(found, parts)

    return task


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts sorted by gram: ranges of their windows that also start earlier."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        doc, body, first = (table.column(k).to_numpy() for k in ("doc", "body", "first"))
        own, _ = _later(doc, body, first, order=())
        table = table.take(pa.array(own)).combine_chunks()
        doc, body, first = doc[own], body[own], first[own]
        column = table.column("context")
        text, offsets = column_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
        count = np.diff(offsets) - WINDOW + 1
        row = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        bucket = window_buckets(np.ascontiguousarray(text))[offsets[:-1][row] + inside]
        by = np.argsort(bucket, kind="stable")
        b = bucket[by]
        copy = np.zeros(len(row), bool)
        copy[by[1:]] = b[1:] == b[:-1]
        edge = copy & ~np.concatenate(([False], copy[:-1] & (row[1:] == row[:-1])))
        stop = copy & ~np.concatenate((copy[1:] & (row[1:] == row[:-1]), [False]))
        a, z = np.flatnonzero(edge), np.flatnonzero(stop)
        r = row[a]
        columns = doc[r], body[r], (first[r] + inside[a]).astype(np.int32), (inside[z] - inside[a]).astype(np.int16)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "body", "first", "more"])

    held, size = [], 0
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        if held and size >= 1 << 20:
            new = np.flatnonzero(gram != held[-1].column("gram")[-1].as_py())
            cut = int(new[0]) if len(new) else batch.num_rows
            held.append(batch.slice(0, cut))
            if len(new):
                yield compared(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size += batch.column("context").nbytes
    if held:
        yield compared(pa.Table.from_batches([b for b in held if b.num_rows]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = column_bytes(batch.column("text"))
        data, found = memoryview(np.ascontiguousarray(text)), batch.column("found")
        lengths = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        first, more = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
        first = first.astype(np.int64)
        ends = np.cumsum(lengths)
        removed, spans, digests = [], [], []
        for k in range(batch.num_rows):
            own = data[offsets[k]:offsets[k + 1]]
            if not lengths[k]:
                removed.append(0)
                spans.append([])
                digests.append(hashlib.sha256(own).hexdigest())
                continue
            s = slice(ends[k] - lengths[k], ends[k])
            by = np.argsort(first[s], kind="stable")
            a, z = first[s][by], np.maximum.accumulate(first[s][by] + more[s][by]) + WINDOW
            new = np.concatenate(([True], a[1:] > z[:-1]))
            a, z = a[new], z[np.append(np.flatnonzero(new)[1:], len(z)) - 1]
            kept = hashlib.sha256()
            for i, j in zip([0, *z.tolist()], [*a.tolist(), len(own)]):
                kept.update(own[i:j])
            removed.append(int((z - a).sum()))
            spans.append([{"start": i, "end": j} for i, j in zip(a.tolist(), z.tolist())])
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256"])


def repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Per document the byte spans to remove because each of their 100-byte strings also starts earlier.

    "Earlier" means in a document with a smaller id, or before it in the same
    document. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and
    end in bytes, end excluded, merged where they touch) and ``kept_sha256`` of
    the bytes that stay.

    Null text counts as empty. A null id comes before all others. Rows that
    repeat an id and text are one document and all get its result; of different
    texts under one id, the one with the smaller hash comes first. Other columns
    are ignored; an empty table gives an empty result. ``crowd`` shares out the
    work and doesn't change the result.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-(1 << 63)).cast("bigint")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # All joins below take the same four columns, so Spark shuffles the texts once.
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), lowest).alias("doc"), F.hash("text").alias("body"), "text")
    sent = keyed.select("doc", "body", "text").mapInArrow(_find_anchors(parts), _ANCHORS)

    def settled(sent: DataFrame) -> DataFrame:
        return sent.repartition("part").sortWithinPartitions("part").mapInArrow(_settle(crowd), _FOUND)

    def opened(contexts: DataFrame) -> DataFrame:
        by_text = contexts.groupBy("doc", "body").agg(F.collect_list(F.struct("first", "more", "gram")).alias("open"))
        return keyed.join(by_text, ["doc", "body"]).select("doc_id", "doc", "body", "text", "open")

    found = materialize(settled(sent), "repeats")
    compared = (opened(found.where("gram is not null and not crowded"))
                .mapInArrow(_cut_contexts, "doc bigint, body int, first int, gram bigint, context binary")
                .repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare_contexts, "doc bigint, body int, first int, more smallint"))
    dealt = settled(opened(found.where("crowded")).mapInArrow(_find_windows(parts), _ANCHORS))
    copies = (found.unionByName(dealt).where("gram is null").select("doc", "body", "first", "more").unionByName(compared)
              .groupBy("doc", "body").agg(F.collect_list(F.struct("first", "more")).alias("found")))
    return (keyed.join(copies, ["doc", "body"], "left").select("doc_id", "text", "found")
            .mapInArrow(_remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, n_removed bigint, "
                                 "spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"))
