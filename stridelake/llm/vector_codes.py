"""Short codes for vectors: each is cut into parts, and each part becomes the index of a codebook entry.

Codebooks are fitted by k-means over all vectors. Components are whole numbers
from the start, so sums, means and distances are exact and every run gives the
same codes, however the rows are dealt over tasks.

The nearest entry is found by *equal-average search*: entries are sorted by the sum
of their components. The squared difference of two vectors' sums, over their
length, never exceeds their squared distance. So the search starts at the part's
own sum and walks outwards on both sides until that bound alone is
greater than the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stridelake.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are stored as this many steps for each unit.
SCALE = 4096
#: Larger components would let squared distances leave the range of 64-bit numbers.
LARGEST = 8192


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``points`` (ties: lowest) and its squared distance."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    own, width = points.sum(axis=1), max(points.shape[1], 1)
    start = np.searchsorted(sums[order], own)
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for way, first in ((1, start), (-1, start - 1)):
        rows, at = np.arange(len(points)), first
        while len(rows):
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            entry = order[at]
            gap = (own[rows] - sums[entry]).astype(np.float64)
            open_ = gap * gap * (1 - 1e-12) <= best[rows].astype(np.float64) * width
            rows, at, entry = rows[open_], at[open_], entry[open_]
            distance = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], entry[better]
            at = at + way
    return index, best


@dataclass
class Codebooks:
    """For each part of a vector, an array of entries (one a row) of whole numbers."""

    parts: list[np.ndarray]

    @property
    def cuts(self) -> list[int]:
        return np.cumsum([0, *(p.shape[1] for p in self.parts)]).tolist()

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(str(x) for p in self.parts for x in p.ravel().tolist()).encode()).hexdigest()

    def assign(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of a list column, with the entry and the squared distance of each part (one column a part)."""
        whole = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), self.cuts[-1])
        found = [nearest(whole[:, a:b], p) for a, b, p in zip(self.cuts, self.cuts[1:], self.parts)]
        return whole, np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str | None = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the vector in whole steps, of all vectors that can be coded.

    Left out are null vectors, those with null, non-finite or over-large components
    (beyond ``LARGEST``), and those of another length than most have.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), (F.col(label) if label else F.lit(None).cast("int")).alias("label"),
                          F.col(vector).cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    steps = materialize(rows.where(F.col("v").isNotNull() & (F.size("v") > 0)).where(fine)
                        .withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("int"))), "vectors")
    usual = steps.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return steps.where(F.size("v") == usual.n) if usual else steps


def fit_codebooks(steps: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the rows of ``whole_vectors``.

    They start as the vectors with the smallest ids (fewer entries if there are
    fewer ids; of rows that share an id, the least vector). Each round moves every entry to the floor of
    the mean of its parts; entries without any stay. Only sums and counts of the
    entries leave the tasks.
    """
    first = steps.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    start = [r.v for r in steps.join(F.broadcast(first), "vec_id").groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()]
    if not start:
        return Codebooks([])
    books = Codebooks([np.array(p, np.int64) for p in np.array_split(np.array(start, np.int64), parts, axis=1)])
    for _ in range(rounds):
        for part, entry, n, total in _totals(steps, books):
            books.parts[part][entry] = np.array(total, np.int64) // n
    return books


def _totals(steps: DataFrame, books: Codebooks) -> list[tuple[int, int, int, list[int]]]:
    """Part, entry, number of vectors and their componentwise sum, for every entry that is the nearest of any."""
    shared = steps.sparkSession.sparkContext.broadcast(books)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        n = [np.zeros(len(p), np.int64) for p in own.parts]
        total = [np.zeros_like(p) for p in own.parts]
        for batch in batches:
            whole, index, _ = own.assign(batch.column("v"))
            for k, (a, b) in enumerate(zip(own.cuts, own.cuts[1:])):
                n[k] += np.bincount(index[:, k], minlength=len(n[k]))
                np.add.at(total[k], index[:, k], whole[:, a:b])
        rows = [(k, e, n[k][e], total[k][e]) for k in range(len(n)) for e in np.flatnonzero(n[k])]
        part, entry, count, sums = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count, pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    found = steps.select("v").mapInArrow(task, "part int, entry int, n bigint, sums array<bigint>")
    added = (found.select("part", "entry", "n", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
             .groupBy("part", "entry").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "value"))).alias("sums")))
    return [(r.part, r.entry, r.n, [s.value for s in r.sums]) for r in added.collect()]


def encode_vectors(steps: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance in steps) of every row."""
    kinds = dict(steps.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    if not books.parts:
        return steps.sparkSession.createDataFrame([], schema)
    shared = steps.sparkSession.sparkContext.broadcast(books)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, distance = shared.value.assign(batch.column("v"))
            digits, size = index.astype(np.uint8).tobytes().hex(), 2 * index.shape[1]
            codes = [digits[i:i + size] for i in range(0, len(digits), size)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                                             ["vec_id", "label", "code", "error"])

    return steps.mapInArrow(task, schema)


def decode_vectors(coded: DataFrame, books: Codebooks) -> DataFrame:
    """``coded`` with ``vector``, the codebook entries that its ``code`` names, in the vectors' own unit."""
    places = [F.element_at(F.lit([[x / SCALE for x in e] for e in p.tolist()]), F.conv(F.substring("code", 2 * k + 1, 2), 16, 10).cast("int") + 1)
              for k, p in enumerate(books.parts)]
    return coded.withColumn("vector", F.concat(*places) if places else F.lit(None).cast("array<double>"))


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over all rows of the same label (null is one)."""
    total = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(total, F.col("label").eqNullSafe(F.col("same")), "left").drop("same")
