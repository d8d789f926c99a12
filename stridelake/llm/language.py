"""Language of documents by cross-parsing.

Labelled text of each language is held in a suffix automaton. A text is read with
each of them: the longest string that the language's sample contains is a phrase,
and the next phrase starts behind it. The language whose sample parses the text in
the fewest phrases, relative to how many it needs for unseen text of its own, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stridelake.llm.utf8 import column_bytes, runs

UNKNOWN = "und"
#: Different labelled texts read for each language. They are whole; those over so many characters come last.
SAMPLE_DOCS, SAMPLE_CHARS = 24, 2500
#: Bytes read at once from one place; many places are read side by side.
STRIDE = 128
#: How sharply the difference in phrases turns into a score.
SHARPNESS = 40.0


def _classes() -> np.ndarray:
    """A small alphabet for bytes: a-z regardless of case, each non-ASCII byte, and one sign for all else."""
    table = np.zeros(256, np.uint8)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = np.arange(27, 155)
    return table


CLASSES = _classes()
LETTERS = CLASSES > 0
SIGNS = 155


def squeeze(text: np.ndarray) -> np.ndarray:
    """Signs of a text, with runs of the sign for "all else" cut to one."""
    signs = CLASSES[text]
    return signs[(signs > 0) | np.concatenate(([True], signs[:-1] > 0))[:len(signs)]]


def suffix_automaton(signs: list[int]) -> np.ndarray:
    """Next state by state and sign; 0 is the start and -1 means the sample doesn't contain the longer string."""
    links, lengths, steps, last = [-1], [0], [{}], 0
    for c in signs:
        new = len(steps)
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = links[p]
        if p >= 0:
            q = steps[p][c]
            if lengths[q] == lengths[p] + 1:
                links[new] = q
            else:
                clone = len(steps)
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                steps.append(dict(steps[q]))
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = clone
                    p = links[p]
                links[q] = links[new] = clone
        last = new
    table = np.full((len(steps), SIGNS), -1, np.int32)
    for state, own in enumerate(steps):
        table[state, list(own)] = list(own.values())
    return table


def phrases(table: np.ndarray, signs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Phrases that the automaton needs for each ``signs[start:end]``, the last one counted by its share of ``STRIDE``."""
    flat, state, count = table.ravel(), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    by = np.argsort(starts - ends, kind="stable")
    at, left = starts[by].copy(), np.sort(ends - starts)
    for k in range(int(left[-1]) if len(left) else 0):
        n = len(left) - int(np.searchsorted(left, k, side="right"))
        sign = signs[at[:n] + k]
        step = flat[state[:n] * SIGNS + sign]
        cut = step < 0
        count[:n] += cut
        state[:n] = np.where(cut, np.maximum(flat[sign], 0), step)
    done = np.empty(len(starts), np.int64)
    done[by] = count
    return done


@dataclass
class Languages:
    """Names, automata, and phrases per sign that each language needs for unseen text of its own."""

    names: list[str]
    tables: list[np.ndarray]
    usual: np.ndarray

    def __getstate__(self) -> tuple:
        """Only the steps that exist travel to the workers; the tables are a hundred times as large."""
        return self.names, [(len(t), at := np.flatnonzero(t >= 0).astype(np.int32), t.ravel()[at]) for t in self.tables], self.usual

    def __setstate__(self, state: tuple) -> None:
        self.names, steps, self.usual = state
        self.tables = [np.full((n, SIGNS), -1, np.int32) for n, _, _ in steps]
        for table, (_, at, to) in zip(self.tables, steps):
            table.ravel()[at] = to

    def costs(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Normalised phrases per sign by document and language; NaN where a document has no letters."""
        signs = [squeeze(text[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        size = np.array([len(s) if s.any() else 0 for s in signs], np.int64)
        data = np.concatenate([s[:n] for s, n in zip(signs, size.tolist())]) if len(signs) else np.zeros(0, np.uint8)
        ends = np.cumsum(size)
        pieces = -(-size // STRIDE)
        row = np.repeat(np.arange(len(size)), pieces)
        start = (ends - size)[row] + (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRIDE
        stop = np.minimum(start + STRIDE, ends[row])
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.stack([np.bincount(row, phrases(t, data, start, stop) + 0.5, len(size)) / size for t in self.tables], 1) / self.usual


def learn(samples: dict[str, list[str]]) -> Languages:
    """Automata from three of four sample texts a language; the fourth tells how many phrases are usual."""
    names, tables, usual = sorted(samples), [], []
    for name in names:
        texts = [np.frombuffer(x.encode(), np.uint8) for x in samples[name]]
        held = texts[3::4] or texts
        read = [t for k, t in enumerate(texts) if k % 4 != 3]
        tables.append(suffix_automaton(np.concatenate([np.append(squeeze(t), 0) for t in read]).tolist()))
        one = Languages([name], tables[-1:], np.ones(1))
        cost = one.costs(np.concatenate(held), np.concatenate(([0], np.cumsum([len(t) for t in held]))))
        usual.append(float(np.nanmean(cost)) if np.isfinite(cost).any() else 1.0)
    return Languages(names, tables, np.array(usual))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Learns from the rows of ``docs`` that have both text and language.

    Of each language ``SAMPLE_DOCS`` whole texts are read, so what reaches the driver doesn't grow with the corpus.
    They are those with the lowest hashes among texts of up to ``SAMPLE_CHARS`` characters, then the
    shortest of the others. Copies count once: no text takes two places or is both learnt and held back.
    """
    read = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
            .withColumns({"hash": F.xxhash64("text"), "size": F.greatest(F.length("text"), F.lit(SAMPLE_CHARS))}))
    order = ["size", "hash"]
    # Only hashes are ranked, so the texts of the corpus are not shuffled.
    chosen = read.select("lang", *order).distinct().withColumn("share", F.pmod("hash", F.lit(64)))
    # The first of each share of a language are ranked first, so a large language isn't sorted in one task.
    for group in (["lang", "share"], ["lang"]):
        chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("n") <= SAMPLE_DOCS)
    rows = read.join(F.broadcast(chosen.select("lang", "hash", "n")), ["lang", "hash"]).groupBy("lang", "n").agg(F.min("text").alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.n)):
        samples.setdefault(r.lang, []).append(r.text)
    return learn(samples)


def languages(docs: DataFrame, model: Languages, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the winner's share against the other languages) by the whole text.

    Null texts, texts without letters and, if nothing was learnt, all texts are
    ``und`` with score 0. Equal costs go to the first name in the alphabet. Every row
    is judged by its text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for i, j in runs(offsets):
                names, score = [UNKNOWN] * (j - i), np.zeros(j - i)
                if own.names:
                    cost = own.costs(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                    known = np.flatnonzero(np.isfinite(cost).all(axis=1))
                    best = cost[known].argmin(axis=1)
                    share = np.exp(-SHARPNESS * (cost[known] - cost[known].min(axis=1, keepdims=True)))
                    score[known] = 1 / share.sum(axis=1)
                    for k, b in zip(known.tolist(), best.tolist()):
                        names[k] = own.names[b]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array(names, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    docs = docs.select(F.col(doc_id).alias("doc_id"), lettered.alias("text"))
    return docs.mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
