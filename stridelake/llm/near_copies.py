"""Near-copies of documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 hash bits, set if over half of the
document's word shingles have it set. Documents whose fingerprints differ in few
bits are linked, and linked documents form a component.

Pairs of fingerprints are found and discarded by *pivot distances*: every
fingerprint has a row of Hamming distances to reference fingerprints. By the
triangle inequality two fingerprints within ``k`` bits differ by at most ``k`` in
every column, so most pairs fall without a comparison; the survivors' own
distance decides. Distances of unrelated fingerprints all lie near 32, so they
can't bring the candidates together: for that the 64 bits are cut into twice as
many blocks as bits may differ, of which at least half must then agree exactly,
and fingerprints meet once for each choice of half the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stridelake.llm.components import components
from stridelake.llm.utf8 import column_bytes
from stridelake.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of one bucket that a task compares; those of larger buckets meet again in smaller ones.
CROWD = 4096
#: Reference fingerprints whose distances are tabled.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: A-Z in lower case, words between ASCII white space, repeated shingles counted."""
    w = text.lower().split()
    if not w:
        return 0
    parts = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    h = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long; 0 for null text or text without a word."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            data = data.tobytes()
            own = [fingerprint(data[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(own, np.uint64).view(np.int64))],
                                             ["doc_id", "print"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, print bigint")


def block_masks(bits: int, within: int = (1 << 64) - 1) -> list[int]:
    """Masks of bits of ``within``, of which at least one leaves any two fingerprints within ``bits`` bits equal."""
    free = [1 << b for b in range(64) if within >> b & 1]
    n = max(2 * bits, 1)
    blocks = [sum(free[len(free) * i // n:len(free) * (i + 1) // n]) for i in range(n)]
    return [sum(c) for c in combinations(blocks, n - bits)] if bits else [within]


def near(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``prints`` that are within ``bits`` bits, directly or through others.

    Grows one component at a time and compares only with prints that are in none
    yet, so a dense group costs few comparisons and gives one link for each member.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, member, root = np.arange(len(prints)), [], []
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            k = queue.pop()
            close = np.flatnonzero((np.abs(table[rest] - table[k]) <= bits).all(axis=1))
            close = close[np.bitwise_count(prints[rest[close]] ^ prints[k]) <= bits]
            if len(close):
                hit = rest[close]
                queue += hit.tolist()
                member += hit.tolist()
                root += [first] * len(hit)
                rest = np.delete(rest, close)
    return prints[np.array(member, np.int64)], prints[np.array(root, np.int64)]


def _link(bits: int, crowd: int | None):
    """Links within each bucket of rows with one ``mask`` and ``key``, which arrive side by side.

    The prints of a bucket with more than ``crowd`` are passed on as ``u`` with their mask instead; links have mask 0.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, passed = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64), None
        for batch in chain(batches, [None]):
            if batch:
                mask, key, own = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("mask", "key", "print"))
                keys, prints = np.concatenate((keys, np.stack((mask, key), 1))), np.concatenate((prints, own.view(np.uint64)))
            if not len(keys):
                continue
            cut = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
            size = np.diff(cut)
            large = size > (crowd or len(keys))
            large[0] |= passed is not None and (keys[0] == passed).all()
            passed = keys[-1].copy() if large[-1] else None
            if batch and passed is None:  # the last bucket may go on in the next batch
                cut, size, large = cut[:-1], size[:-1], large[:-1]
            few = (size > 1) & ~large
            found = [near(prints[a:a + n], bits) for a, n in zip(cut[:-1][few].tolist(), size[few].tolist())]
            u, v = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*found) if found else ((), ())))
            dense, done = np.flatnonzero(np.repeat(large, size)), cut[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((u, prints[dense])).view(np.int64)), pa.array(np.concatenate((v, prints[dense])).view(np.int64)),
                 pa.array(np.concatenate((np.zeros(len(u), np.int64), keys[dense, 0])))], ["u", "v", "mask"])
            keys, prints = keys[done:], prints[done:]

    return task


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Pairs ``u``, ``v`` that connect all different fingerprints within ``bits`` bits of each other.

    Prints that agree on half of the bits meet in one bucket. Those of a bucket with more than ``crowd`` prints meet
    again in smaller ones, where they also agree on half of the other bits, so its comparisons spread over tasks.
    """
    def met(masked: DataFrame, crowd: int | None) -> DataFrame:
        return (masked.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
                .repartition("mask", "key").sortWithinPartitions("mask", "key")
                .mapInArrow(_link(bits, crowd), "u bigint, v bigint, mask bigint"))

    first = block_masks(bits)
    every = F.explode(F.array(*(F.lit(_signed(m)).cast("bigint") for m in first)))
    found = materialize(met(prints.select("print", every.alias("mask")), crowd), "met")
    finer = prints.sparkSession.createDataFrame(
        [(_signed(m), _signed(m | more)) for m in first for more in block_masks(bits, (1 << 64) - 1 - m)], "mask bigint, finer bigint")
    again = found.where("mask != 0").join(F.broadcast(finer), "mask").select(F.col("u").alias("print"), F.col("finer").alias("mask"))
    return found.where("mask = 0").unionByName(met(again.distinct(), None)).select("u", "v")


def _grouped(docs: DataFrame, doc_id: str, text: str, words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``print`` of every row; and each different ``print`` with its first id and the ``root`` of its component."""
    prints = materialize(fingerprints(docs, doc_id, text, words), "fingerprints")
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(links(first.select("print"), bits))
    return prints, first.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that a document reaches over links between
    fingerprints that differ in at most ``bits`` bits; a document without links
    has its own id. Equal fingerprints are always linked.

    Null and empty texts have fingerprint zero, which links like any other. Rows
    with a null id get the component of their fingerprint, null if no row of it has
    an id. Repeated rows give repeated results; an empty table gives none.
    """
    prints, rooted = _grouped(docs, doc_id, text, words, bits)
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(rooted.join(least, "root").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def _with_print(docs: DataFrame, name: str, text: str, words: int) -> DataFrame:
    """``docs`` with the fingerprint of each row's own text in the new column ``name``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [fingerprint((x or "").encode(), words) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(own, np.uint64).view(np.int64))], [*batch.schema.names, name])

    return docs.mapInArrow(task, StructType([*docs.schema.fields, StructField(name, LongType())]))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group of near-copies: the one with the smallest id.

    A row without an id stays only where no row of its group has one. Rows are
    told apart by id and fingerprint, so an id used for two unrelated texts keeps
    both, and of repeated rows one stays.
    """
    prints, rooted = _grouped(docs, doc_id, text, words, bits)
    chosen = rooted.groupBy("root").agg(F.min(F.struct(F.isnull("first").alias("nameless"), "first", "print")).alias("kept"))
    kept = materialize(chosen.select(F.col("kept.first").alias("kept_id"), F.col("kept.print").alias("kept_print")), "kept")
    stays = (F.col("doc_id").eqNullSafe(F.col("kept_id"))) & (F.col("print") == F.col("kept_print"))
    ids = prints.join(kept, F.col("print") == F.col("kept_print"), "left").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.count_if(stays).alias("n_kept"))
    # Most ids stand for one row, which the id alone decides. Rows that share an id, or have none, are looked at again.
    unclear = F.isnull("doc_id") | (F.col("n") > 1)
    settled = materialize(ids.where(unclear | (F.col("n_kept") == 0)).select(F.col("doc_id").alias("settled_id"), unclear.alias("unclear"), "n_kept"), "settled")
    plain = docs.join(settled.select("settled_id"), docs[doc_id].eqNullSafe(settled["settled_id"]), "left_anti")
    shared = settled.where("unclear and n_kept > 0")
    if shared.isEmpty():
        return plain
    name = "_print"
    while name in docs.columns:
        name += "_"
    again = _with_print(docs.join(shared, docs[doc_id].eqNullSafe(shared["settled_id"]), "left_semi"), name, text, words)
    own = again.join(kept, again[doc_id].eqNullSafe(kept["kept_id"]) & (again[name] == kept["kept_print"]), "left_semi")
    return plain.unionByName(own.dropDuplicates([name]).drop(name))
