"""Quality decisions on documents: fixed rules first, then a classifier trained on labelled rows.

The classifier is a logistic regression over hashed word and character n-grams.
Its scores are calibrated to probabilities on labelled documents held out of the
fit (Platt scaling), so a fixed threshold keeps its meaning when it is retrained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stridelake.llm.hashing import all_words, mix, pair_hashes, span_hashes
from stridelake.llm.logistic import fit_line, sigmoid
from stridelake.llm.utf8 import RUN_BYTES, column_bytes, runs, spaces

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Documents are kept at this calibrated probability of good quality.
KEEP_FROM = 0.5

#: Hash buckets for features, and labelled documents (lowest hashes of id) the fit reads at most.
BUCKETS = 1 << 18
TRAIN_DOCS = 3000


def _repeated(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a key that their document has twice or more, and which of them come after the first."""
    by = np.lexsort((key, doc))
    same = (doc[by][1:] == doc[by][:-1]) & (key[by][1:] == key[by][:-1])
    later = np.zeros(len(doc), bool)
    any_ = np.zeros(len(doc), bool)
    later[by[1:]] = same
    any_[by[1:]] = same
    any_[by[:-1]] |= same
    return any_, later


@dataclass
class Words:
    """Words of a run of documents: the row, hash, start and end of each."""

    row: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words_of(text: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(*all_words(text, offsets, lambda t: ~spaces(t)))


def statistics(text: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Counts per document over its whole text."""
    n = len(offsets) - 1
    per_row = lambda marks: np.array([np.count_nonzero(marks[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    count = np.bincount(words.row, minlength=n)
    line_row, lines, starts, ends = all_words(text, offsets, lambda t: t != 10)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_row, lines = line_row[worded], lines[worded]
    _, later = _repeated(line_row, lines)
    covered = np.zeros(len(words.row) + 1, np.int32)
    k = REPEAT_WINDOW
    if len(words.row) >= k:
        first = np.flatnonzero(words.row[k - 1:] == words.row[:len(words.row) - k + 1])
        again, _ = _repeated(words.row[first], span_hashes(words.hashes, first, first + k))
        covered[first[again]] += 1
        covered[first[again] + k] -= 1
    in_repeat = np.cumsum(covered)[:-1] > 0
    return {"n_words": count, "word_chars": per_row(~spaces(text) & ((text & 0xC0) != 0x80)), "n_symbols": per_row(symbol[text]),
            "n_dup_lines": np.bincount(line_row, later, n).astype(np.int64),
            "n_repeat_words": np.bincount(words.row, in_repeat, n).astype(np.int64)}


def features(text: np.ndarray, offsets: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash bucket of every word, word pair and 4-byte string, in portions of bounded size."""
    bucket = lambda h: (h % np.uint64(BUCKETS)).astype(np.int64)
    yield words.row, bucket(words.hashes)
    pair = words.row[1:] == words.row[:-1]
    yield words.row[1:][pair], bucket(pair_hashes(words.hashes[:-1], words.hashes[1:])[pair])
    for a in range(0, len(text) - 3, RUN_BYTES):
        part = np.ascontiguousarray(text[a:a + RUN_BYTES + 3])
        four = np.ndarray((len(part) - 3,), "<u4", part, strides=(1,)).astype(np.uint64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, a, a + len(part))))
        whole = row[3:] == row[:-3]
        yield row[:-3][whole], bucket(mix(four)[whole])


def counted_features(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and number of all features, each bucket of a row once."""
    found = [np.unique(row * BUCKETS + bucket, return_counts=True) for row, bucket in features(text, offsets, words_of(text, offsets))]
    pair, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pair // BUCKETS, pair % BUCKETS, np.bincount(place, np.concatenate([n for _, n in found]), len(pair))


@dataclass
class Model:
    """Weights by hash bucket and the two numbers of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        """Mean weight of the features of each of ``n`` rows."""
        total, count = np.zeros(n), np.zeros(n)
        for row, bucket in found:
            total += np.bincount(row, self.weights[bucket], n)
            count += np.bincount(row, minlength=n)
        return total / np.maximum(count, 1)

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margin + self.offset)


def fit(good: np.ndarray, row: np.ndarray, bucket: np.ndarray, count: np.ndarray, rounds: int = 60) -> Model:
    """Fits on four fifths of the documents and calibrates on the rest, from the features of each.

    Without documents of both kinds there is nothing to learn: every text then gets
    the share of good ones among the labels (1 if there are none).
    """
    y = np.asarray(good, bool)
    if y.all() or not y.any():
        share = float(y.mean()) if len(y) else 1.0
        return Model(np.zeros(BUCKETS), 0.0, 20.0 * (2 * share - 1))
    value = (count / np.bincount(row, count, len(y))[row]).astype(np.float32)
    held = np.arange(len(y)) % 5 == 4
    if not (y[~held].any() and (~y[~held]).any()):
        held[:] = False
    balance = np.where(y, 0.5 / max(y[~held].sum(), 1), 0.5 / max((~y[~held]).sum(), 1)) * ~held
    weights, bias, grown = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-8)
    for _ in range(rounds):
        p = sigmoid(np.bincount(row, weights[bucket] * value, len(y)) + bias)
        error = (y - p) * balance
        step = np.bincount(bucket, error[row] * value, BUCKETS) - 1e-7 * weights
        grown += step * step
        weights += 20 * step / np.sqrt(grown)
        bias += error.sum()
    margin = np.bincount(row, weights[bucket] * value, len(y))
    check = held if y[held].any() and (~y[held]).any() else np.ones(len(y), bool)
    return Model(weights, *fit_line(margin[check], y[check]))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of each whole text, as two lists."""
    for batch in batches:
        text, offsets = column_bytes(batch.column("text"))
        for i, j in runs(offsets):
            row, bucket, n = counted_features(text[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            cut = np.searchsorted(row, np.arange(j - i + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cut), pa.array(x.astype(np.int32))) for x in (bucket, n)]
            yield pa.RecordBatch.from_arrays([batch.column("good").slice(i, j - i), *lists], ["good", "bucket", "n"])


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """A model from the rows of ``labels`` (``doc_id`` and 0 or 1) whose document has text.

    Whole texts of at most ``TRAIN_DOCS`` labelled documents are read, half of each kind where
    there are enough, those with the lowest hashes of their id. Rows without label or id are left out, and an id
    counts once: as poor if any label says so, with the least of its texts. Tasks count the features, of which
    a document has ``BUCKETS`` at most; only the counts reach the fit.
    """
    known = (labels.select(F.col(doc_id).alias("id"), (F.col(label) == 1).alias("good"))
             .where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good")))
    pick = [known.where("good" if good else "not good").orderBy(F.xxhash64("id"), "id").limit(TRAIN_DOCS // 2) for good in (True, False)]
    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
             .join(F.broadcast(pick[0].unionByName(pick[1])), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("good").alias("good")))
    found = (texts.orderBy(F.xxhash64("id", F.lit(7))).select("text", "good")
             .mapInArrow(_count_features, "good boolean, bucket array<int>, n array<int>").toArrow().combine_chunks())
    bucket, n = (found[k].combine_chunks() for k in ("bucket", "n"))
    return fit(found["good"].to_numpy(), np.repeat(np.arange(len(bucket), dtype=np.int32), np.diff(bucket.offsets.to_numpy())),
               bucket.flatten().to_numpy(), n.flatten().to_numpy())


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judge(model: Model, column: pa.Array, keep_from: float) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Counts and verdicts for runs of a text column, each with its first row."""
    text, offsets = column_bytes(column)
    for i, j in runs(offsets):
        part, at = text[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        words = words_of(part, at)
        found = {k: v.astype(np.int64) for k, v in statistics(part, at, words).items()}
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        good = model.probability(model.margin(features(part, at, words), j - i))
        yield i, found | {"base_failed": failed, "kept": ~failed & (good >= keep_from), "p_good": good}


def quality(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Statistics of every whole text, whether the fixed rules reject it, its calibrated ``p_good`` and the verdict ``kept``.

    The rules reject texts of fewer than 20 words and texts in which over 30 % of
    the words lie in 8-word windows that occur twice or more. Null text has no
    words and is rejected. Rows are judged one by one, so repeated rows and null
    ids get results of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in _judge(shared.value, batch.column("text"), keep_from):
                ids = batch.column("doc_id").slice(i, len(found["kept"]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, {', '.join(c + ' bigint' for c in COUNTS)}, "
                                 "base_failed boolean, kept boolean, p_good double")


def good_documents(docs: DataFrame, model: Model, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``quality`` keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [found["kept"] for _, found in _judge(shared.value, batch.column(text), keep_from)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(task, docs.schema)
