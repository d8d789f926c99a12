"""Numbers of tokens of documents, without their ids.

Each distinct piece of text is tokenised once. Tasks over the documents send out
where in a chunk of documents each piece occurs; where the rows of a piece meet,
its number of tokens is found once and joined to them, and the products are summed
per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stridelake.llm.tokens import piece_ids, pieces

LIMIT = 1024
#: Documents of a chunk (at most 2**16) and characters after which it ends.
CHUNK_DOCS, CHUNK_CHARS = 1 << 16, 24 << 20
#: The rows of a piece found this often in a chunk are spread over all tasks instead of meeting in one.
FREQUENT = 1000

#: ``docs`` packs id, bytes and whether there is an id for each document: Spark measures list columns anew for every row.
_PIECES = pa.schema([("piece", pa.string()), ("chunk", pa.int64()), ("spread", pa.int64()), ("places", pa.binary()), ("docs", pa.binary())])
_SUMS = pa.schema([("chunk", pa.int64()), ("places", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())), _PIECES.field("docs")])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk a row for each piece with the places of the documents it occurs in, repeated as often, and a row that lists the documents."""
    vocabulary: defaultdict[str, int] = defaultdict()
    vocabulary.default_factory = vocabulary.__len__
    chunk, chars, docs, codes = TaskContext.get().partitionId() << 32, 0, [], []

    def sent() -> Iterator[pa.RecordBatch]:
        code = np.concatenate(codes)
        place = np.repeat(np.arange(len(docs), dtype=np.uint16), [len(x) for x in codes])[np.argsort(code, kind="stable")]
        often = np.bincount(code, minlength=len(vocabulary))
        ends, names = np.concatenate(([0], np.cumsum(often))), list(vocabulary)
        yield pa.RecordBatch.from_pylist([{"chunk": chunk, "spread": chunk, "docs": np.array(docs, np.int64).tobytes()}], schema=_PIECES)
        for a in range(0, len(names), 50_000):
            own, at = names[a:a + 50_000], ends[a:a + 50_001]
            places = pa.Array.from_buffers(pa.binary(), len(own), [
                None, pa.py_buffer((2 * (at - at[0])).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(place[at[0]:at[-1]]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.string()), pa.array(np.full(len(own), chunk)), pa.array(np.where(np.diff(at) >= FREQUENT, chunk, -1)),
                 places, pa.nulls(len(own), _PIECES.field("docs").type)], schema=_PIECES)

    for batch in batches:
        for key, size, text in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "n_bytes", "text"))):
            docs.append((key or 0, size, key is not None))
            codes.append(np.fromiter(map(vocabulary.__getitem__, pieces(text)), np.int32))
            chars += len(text)
            if chars >= CHUNK_CHARS or len(docs) == CHUNK_DOCS:
                yield from sent()
                vocabulary.clear()
                chunk, chars, docs, codes = chunk + 1, 0, [], []
    if docs:
        yield from sent()


def _products(tokenizer: str):
    """Sums of tokens per chunk and document over the pieces of this task; rows come sorted by chunk."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = piece_ids(tokenizer), {}

        def tokens(piece: str) -> int:
            if piece not in known:
                known[piece] = len(encoder.encoded(piece)) // 4
            return known[piece]

        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            for a, z in zip(cut := np.flatnonzero(np.concatenate(([True], chunk[1:] != chunk[:-1]))).tolist(), [*cut[1:], len(chunk)]):
                own = batch.slice(a, z - a)
                listed = own.filter(own.column("piece").is_null())
                if listed.num_rows:
                    yield pa.RecordBatch.from_arrays([listed.column("chunk"), *(pa.nulls(listed.num_rows, pa.list_(pa.int64())) for _ in "ab"),
                                                      listed.column("docs")], schema=_SUMS)
                own = own.filter(own.column("piece").is_valid())
                if own.num_rows:
                    n = np.fromiter(map(tokens, own.column("piece").to_pylist()), np.int64)
                    places = own.column("places")
                    often = pa.compute.binary_length(places).to_numpy(zero_copy_only=False) // 2
                    place = np.frombuffer(b"".join(places.to_pylist()), np.uint16)
                    total = np.bincount(place, np.repeat(n, often)).astype(np.int64)
                    at = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays([pa.array([chunk[a]]), pa.array([at], _SUMS.field("places").type), pa.array([total[at]], _SUMS.field("tokens").type),
                                                      pa.nulls(1, _SUMS.field("docs").type)], schema=_SUMS)

    return task


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its bytes and tokens; rows come sorted by chunk, the list of its documents first."""
    docs, total = None, np.zeros(0, np.int64)

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs[:, 0], mask=docs[:, 2] == 0), pa.array(docs[:, 1]), pa.array(total)],
                                          ["doc_id", "n_bytes", "n_tokens"])

    for batch in batches:
        for k in range(batch.num_rows):
            if batch.column("docs")[k].is_valid:
                if docs is not None:
                    yield done()
                docs = np.frombuffer(batch.column("docs")[k].as_py(), np.int64).reshape(-1, 3)
                total = np.zeros(len(docs), np.int64)
            else:
                at, n = (batch.column(c)[k].values.to_numpy() for c in ("places", "tokens"))
                total[at] += n
    if docs is not None:
        yield done()


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, readable on
    every worker. Counts are those of the library for the whole text, without
    added special tokens; the string of a special token in a text counts as one.

    Null and empty texts have no tokens. Every row gets a result of its own, also
    where ids are null or repeated; an empty table gives none.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    met = (docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text")
           .mapInArrow(_occurrences, "piece string, chunk bigint, spread bigint, places binary, docs binary")
           .repartition("piece", "spread").sortWithinPartitions("chunk"))
    sums = met.mapInArrow(_products(tokenizer), "chunk bigint, places array<bigint>, tokens array<bigint>, docs binary")
    return (sums.repartition("chunk").sortWithinPartitions("chunk", F.col("docs").isNull())
            .mapInArrow(_totals, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
