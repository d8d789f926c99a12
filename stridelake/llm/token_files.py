"""Tokenised documents as one long id array with compact document boundaries.

A written table holds blocks of whole documents in ascending id order. A block's
ids lie end to end as little-endian numbers, 2 bytes each where the vocabulary
allows it. The ends of its documents are Elias-Fano coded: for n documents over u
ids the low bits of each end are packed side by side and the high bits stand in
unary, about 2 + log2(u / n) bits a document instead of 64. ``Boundaries.select``
finds any document's end from a sample of the unary part, without unpacking it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stridelake.llm.tokens import piece_ids

END_ID = 0
#: Ids in a block, a longer document being a block of its own.
BLOCK_IDS = 1 << 21
#: Every so many documents the place of the unary bit is kept.
SAMPLE = 256

_BLOCK = ("part int, block int, n_ids bigint, n_docs bigint, width int, ids binary, doc_ids array<bigint>, "
          "low_bits int, low binary, high binary, sample array<bigint>")


class Boundaries:
    """Elias-Fano coded, non-decreasing ends of documents."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, sample: np.ndarray):
        self.low_bits, self.low, self.high, self.sample = low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), sample

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        """Codes ``ends``, sorted numbers that are not negative."""
        n = len(ends)
        bits = max(int(ends[-1]) // n, 1).bit_length() - 1 if n else 0
        low = (ends[:, None] >> np.arange(bits) & 1).astype(np.uint8)
        at = (ends >> bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(bits, np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), at[::SAMPLE])

    def _low(self, k: np.ndarray) -> np.ndarray:
        at = k[:, None] * self.low_bits + np.arange(self.low_bits)
        return ((self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, k: int) -> int:
        """The end of document ``k``, from 0."""
        at = int(self.sample[k // SAMPLE])
        skip, byte = k % SAMPLE, at >> 3
        bits = int(self.high[byte]) >> (at & 7) << (at & 7)
        while (n := bits.bit_count()) <= skip:
            skip, byte = skip - n, byte + 1
            bits = int(self.high[byte])
        for _ in range(skip):
            bits &= bits - 1
        at = byte * 8 + (bits & -bits).bit_length() - 1
        return (at - k << self.low_bits) + int(self._low(np.array([k]))[0])

    def all(self, n: int) -> np.ndarray:
        """The ends of all ``n`` documents."""
        at = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:n]
        k = np.arange(n)
        return (at - k << self.low_bits) + self._low(k)


def _encode(path: str, width: int, end: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(path)

        def block(part: int, number: int, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for _, x in held], np.int64)
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            ends = Boundaries.of(np.cumsum(lengths))
            row = {"part": part, "block": number, "n_ids": len(ids), "n_docs": len(held), "width": width,
                   "ids": ids.astype(f"<u{width}").tobytes(), "doc_ids": [k for k, _ in held], "low_bits": ends.low_bits,
                   "low": ends.low.tobytes(), "high": ends.high.tobytes(), "sample": ends.sample.tolist()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("n_docs", pa.int64()),
                            ("width", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                            ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("sample", pa.list_(pa.int64()))])
        last, held, size, number, part = np.uint32(end).tobytes(), [], 0, 0, 0
        for batch in batches:
            for part, key, text in zip(*(batch.column(k).to_pylist() for k in ("part", "doc_id", "text"))):
                ids = encoder.ids(text or "") + last
                if held and size + len(ids) > 4 * BLOCK_IDS:
                    yield block(part, number, held)
                    held, size, number = [], 0, number + 1
                held.append((key, ids))
                size += len(ids)
        if held:
            yield block(part, number, held)

    return task


def write_tokens(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end: int = END_ID) -> None:
    """Encodes every whole text, ends it with the id ``end`` and writes the blocks to a new Parquet folder ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, readable on
    every worker. Null text has no ids but the end. Rows with a null id come
    first; rows that repeat an id are neighbours, ordered by the text's hash.
    """
    from tokenizers import Tokenizer

    width = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(_encode(tokenizer, width, end), _BLOCK).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['width']}")
            ends = Boundaries(row["low_bits"], row["low"], row["high"], np.array(row["sample"])).all(row["n_docs"])
            starts = np.concatenate(([0], ends[:-1]))
            crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads a folder of ``write_tokens``: per document ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit numbers, the end included.
    """
    blocks = spark.read.parquet(path)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .withColumn("earlier", F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = (blocks.select("part", "block", "n_ids").withColumn("within", within).join(parts.select("part", "earlier"), "part")
              .select("part", "block", (F.coalesce("within", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("before")))
    return (blocks.join(before, ["part", "block"])
            .select("ids", "width", "n_docs", "doc_ids", "low_bits", "low", "high", "sample", "before")
            .mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
