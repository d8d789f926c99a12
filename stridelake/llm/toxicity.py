"""Toxic passages of documents, and how likely each document is toxic.

Every token has the log-odds of toxic against other texts, learnt from labelled
ones. A Dirichlet prior keeps rare tokens near zero. Less a fixed bar, ordinary
tokens score below zero, and a passage is a stretch whose sum can't be raised by
moving its ends: one linear scan finds all of them. How often passages of each
score come up by chance follows an extreme-value law fitted on clean texts; it
turns a document's passages into one number, which is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stridelake.llm.hashing import word_runs
from stridelake.llm.logistic import fit_line, sigmoid
from stridelake.llm.utf8 import column_bytes

#: Weight of the prior, in texts: a token found in fewer tells little.
PRIOR_TEXTS = 2.0
#: Log-odds a token needs to count for a passage rather than against it.
BAR = 2.0
#: Hash buckets for tokens.
BUCKETS = 1 << 21
#: Different labelled texts (lowest hashes first) the fit reads at most of each kind; every fourth calibrates.
TRAIN_TEXTS = 8000
#: Documents are called toxic from this probability on.
TOXIC_FROM = 0.3
#: A passage is reported if a clean document of that length has fewer than so many as strong ones.
EXPECTED_BY_CHANCE = 0.05


def letters(text: np.ndarray) -> np.ndarray:
    """Which bytes belong to tokens: ASCII letters and everything beyond ASCII."""
    return ((text | 32) - np.uint8(97) < 26) | (text >= 128)


def _tokens(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash bucket of every token, in order; ASCII letters count in lower case."""
    lower = np.where(text - np.uint8(65) < 26, text | 32, text)
    found = [(row, (h % np.uint64(BUCKETS)).astype(np.int32)) for row, h, *_ in word_runs(lower, offsets, letters)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal stretches of ``scores`` as (first, end, sum), in order; linear in their number.

    A maximal stretch has a positive sum that no shorter or longer stretch around it
    or inside it beats. Each one found so far knows the sum before it and up to its
    end, and the last earlier one that started from a lower sum; a new positive score
    joins with the stretches since then if they ended lower than it does.
    """
    total = np.cumsum(scores, dtype=np.float64)
    at = np.flatnonzero(scores > 0)
    first, end, before, upto, lower = [], [], [], [], []
    for i, high in zip(at.tolist(), total[at].tolist()):
        start, low = i, total[i - 1].item() if i else 0.0
        k = len(first) - 1
        while True:
            while k >= 0 and before[k] >= low:
                k = lower[k]
            if k < 0 or upto[k] >= high:
                break
            start, low, joined, k = first[k], before[k], k, lower[k]
            for x in (first, end, before, upto, lower):
                del x[joined:]
        for x, value in zip((first, end, before, upto, lower), (start, i + 1, low, high, k)):
            x.append(value)
    return [(a, b, u - l) for a, b, l, u in zip(first, end, before, upto)]


@dataclass
class Model:
    """Token scores by bucket, the law of chance passages, and the calibration."""

    scores: np.ndarray
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def passages(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of tokens and passages of each text."""
        row, bucket = _tokens(text, offsets)
        score, cut = self.scores[bucket], np.searchsorted(row, np.arange(len(offsets)))
        hopeful = np.add.reduceat(np.append(score > 0, False), np.minimum(cut[:-1], len(score))) if len(offsets) > 1 else []
        for a, b, any_ in zip(cut[:-1].tolist(), cut[1:].tolist(), hopeful):
            yield b - a, best_passages(score[a:b]) if any_ and b > a else []

    def log_expected(self, n: int, score: float) -> float:
        """Log of how many passages of at least this score ``n`` tokens of clean text have on average."""
        return log(self.rate * max(n, 1)) - self.decay * score

    def evidence(self, n: int, scores: list[float]) -> float:
        """Minus the log chance that clean text has as many such passages, for the most telling number of them."""
        ranked = sorted(scores, reverse=True)
        return max([0.0, *(lgamma(r + 2) - (r + 1) * self.log_expected(n, s) for r, s in enumerate(ranked))])

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.log1p(evidence) + self.offset)


def _sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> DataFrame:
    """``text``, ``toxic`` and ``checks`` (held back for calibration) of the labelled texts that are learnt from."""
    known = (labels.select(F.col(doc_id).alias("id"), (F.col(label) == 1).alias("toxic"))
             .where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic")))
    named = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    texts = named.select("id", F.xxhash64("text").alias("h")).join(known, "id").groupBy("h").agg(F.max("toxic").alias("toxic"), F.min("id").alias("id"))
    few = [texts.where(kind).orderBy("h").limit(TRAIN_TEXTS) for kind in ("toxic", "not toxic")]
    chosen = few[0].unionByName(few[1]).withColumn("checks", F.pmod(F.xxhash64("h"), F.lit(4)) == 0)
    return (named.join(F.broadcast(chosen), "id").where(F.xxhash64("text") == F.col("h"))
            .dropDuplicates(["h"]).select("text", "toxic", "checks"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, the texts of a task that hold its tokens, and how many of them are toxic."""
    n, bad = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        row, bucket = _tokens(*column_bytes(batch.column("text")))
        once = np.unique(row * BUCKETS + bucket)
        np.add.at(n, once % BUCKETS, 1)
        np.add.at(bad, once[toxic[once // BUCKETS]] % BUCKETS, 1)
    some = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, n[some].astype(np.int64), bad[some].astype(np.int64))], ["bucket", "n", "bad"])


def token_scores(texts: DataFrame) -> np.ndarray:
    """Log-odds of each bucket's tokens less the bar, from ``text`` and ``toxic``.

    The prior of a token is the share of toxic texts over all tokens, with a
    weight of ``PRIOR_TEXTS``. Tokens never found in a toxic text count as neutral.
    """
    counts = texts.select("text", "toxic").mapInArrow(_count_tokens, "bucket bigint, n bigint, bad bigint").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    found = counts.where("bad > 0").toArrow()
    bucket, n, bad = (found.column(k).to_numpy() for k in ("bucket", "n", "bad"))
    all_n = counts.agg(F.sum("n")).first()[0] or 0
    scores = np.full(BUCKETS, -BAR, np.float32)
    if 0 < bad.sum() < all_n:
        usual = bad.sum() / all_n
        share = (bad + PRIOR_TEXTS * usual) / (n + PRIOR_TEXTS)
        scores[bucket] += np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    return scores


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """A model from the documents with a row in ``labels`` (``doc_id`` and 0 or 1).

    Learns from whole texts, at most ``TRAIN_TEXTS`` different ones of each kind.
    Copies count once, as toxic if any of them is. Without texts of both kinds every text gets
    the share of toxic ones among the labels (0 if there are none).
    """
    texts = _sample(docs, labels, doc_id, text, label).persist()
    kinds = {r.toxic: r["count"] for r in labels.where(F.col(label).isin(0, 1)).groupBy((F.col(label) == 1).alias("toxic")).count().collect()}
    model = Model(token_scores(texts.where("not checks")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = zip(*shared.value.passages(*column_bytes(batch.column("text")))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(n, pa.int64()), pa.array([[s for *_, s in p] for p in found], pa.list_(pa.float64()))],
                                             ["toxic", "n", "scores"])

    seen = texts.where("checks").select("text", "toxic").mapInArrow(task, "toxic boolean, n bigint, scores array<double>").collect()
    texts.unpersist()
    toxic = np.array([r.toxic for r in seen], bool)
    if toxic.all() or not toxic.any():
        share = kinds.get(True, 0) / max(sum(kinds.values()), 1)
        model.offset = float(np.clip(log(max(share, 1e-9) / max(1 - share, 1e-9)), -20, 20))
        return model
    chance = [s for r in seen if not r.toxic for s in r.scores]
    model.rate = (len(chance) + 1) / (sum(r.n for r in seen if not r.toxic) + 1)
    model.decay = (len(chance) + 1) / (sum(chance) + 1)
    evidence = np.log1p([model.evidence(r.n, r.scores) for r in seen])
    weight = np.where(toxic, kinds[True] / toxic.sum(), kinds[False] / (~toxic).sum())
    model.slope, model.offset = fit_line(evidence, toxic, weight * len(toxic) / weight.sum())
    return model


def toxicity(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic) and ``passages`` of every whole text.

    A passage has its ``first`` token, its ``end`` (the one after its last) and its
    ``log_odds``; those that clean text of the same length would rarely have are listed.
    Null and empty texts have no passages and the score of a document without any.
    Repeated rows and null ids get results of their own; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            evidence, listed = [], []
            for n, found in own.passages(*column_bytes(batch.column("text"))):
                evidence.append(own.evidence(n, [s for *_, s in found]))
                listed.append([dict(first=a, end=b, log_odds=s) for a, b, s in found if own.log_expected(n, s) < log(EXPECTED_BY_CHANCE)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.probability(np.array(evidence, float))), pa.array(listed, kind)],
                                             ["doc_id", "score", "passages"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, passages array<struct<first: bigint, end: bigint, log_odds: double>>")
