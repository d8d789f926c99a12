"""Benchmark text found inside documents by Wu-Manber multi-pattern search.

Every run of ten consecutive words of a benchmark item is a test string. Texts
and test strings are brought to one form: A-Z in lower case, words of letters,
digits and non-ASCII characters with one blank around each. A table of block
shifts says how far the search may jump at an 8-byte block; at a shift of zero the
block is the end of some strings' common length, the strings with that end are
looked up and compared byte by byte.

Strings are searched in groups of similar length, since the shortest one limits
the jumps. The search runs over many places of a text at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from stridelake.llm.utf8 import column_bytes, runs
from stridelake.session import materialize

WINDOW_WORDS = 10
BLOCK = 8
#: Text between two places at which the search starts.
STRIDE = 512
TABLE_BITS = 20
#: Characters of benchmark text searched for at once; more takes several passes, one after the other.
#: The search tables take about 100 bytes a character in each worker.
PASS_CHARS = 4 << 20

#: Bytes that separate words become blanks, A-Z become a-z.
_FORM = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    return text.translate(_FORM).split()


@dataclass
class Group:
    """Test strings whose first ``length`` bytes are searched for."""

    length: int
    block: int
    shift: np.ndarray
    ends: dict[int, list[bytes]] = field(default_factory=lambda: defaultdict(list))


def _blocks(text: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each position as one number; ``text`` has 8 spare bytes at its end."""
    whole = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    return whole.astype(np.uint64) & np.uint64((1 << 8 * size) - 1)


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks * _SPREAD) >> np.uint64(64 - TABLE_BITS)


class Strings:
    """Test strings with the items they come from, ready to search."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS):
        self.items: dict[bytes, tuple[str] | set[str]] = {}
        for name, text in items:
            own, alone = words(text), (name,)
            for i in range(max(len(own) - window, 0) + 1 if own else 0):
                string = b" " + b" ".join(own[i:i + window]) + b" "
                known = self.items.setdefault(string, alone)
                if isinstance(known, set):
                    known.add(name)
                elif known != alone:
                    self.items[string] = {*known, name}
        by_length = defaultdict(list)
        for s in self.items:
            by_length[min(len(s).bit_length(), 6)].append(s)
        self.groups = [self._group(strings) for strings in by_length.values()]

    def _group(self, strings: list[bytes]) -> Group:
        length = min(map(len, strings))
        block = min(BLOCK, length)
        group = Group(length, block, np.full(1 << TABLE_BITS, length - block + 1, np.int64))
        heads = np.frombuffer(b"".join({s[:length] for s in strings}) + bytes(8), np.uint8)
        found = _blocks(heads, block)
        for at in range(length - block + 1):
            np.minimum.at(group.shift, _slot(found[at:len(heads) - 8:length]), length - block - at)
        for s in strings:
            group.ends[int.from_bytes(s[length - block:length], "little")].append(s)
        return group

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """Every occurrence of a test string in ``text``: its position and the string."""
        found = []
        data = np.frombuffer(text + bytes(8), np.uint8)
        for g in self.groups:
            if len(text) < g.length:
                continue
            blocks = _blocks(data, g.block)
            at = np.arange(g.length - g.block, len(text) - g.block + 1, STRIDE)
            end = np.minimum(at + STRIDE, len(text) - g.block + 1)
            hits = []
            while len(at):
                jump = g.shift[_slot(blocks[at])]
                hits.append(at[jump == 0])
                at = at + np.maximum(jump, 1)
                on = at < end
                at, end = at[on], end[on]
            hits = np.concatenate(hits)
            for p, b in zip(hits.tolist(), blocks[hits].tolist()):
                start = p - g.length + g.block
                found += ((start, s) for s in g.ends.get(b, ()) if text.startswith(s, start))
        return found


def _formed(data: bytes, offsets: np.ndarray) -> tuple[list[list[bytes]], bytes, np.ndarray]:
    """Words of each document, and all of them in the form to search, with each document's end."""
    own = [words(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    forms = [b" " + b" ".join(w) + b" \n" for w in own]
    return own, b"".join(forms), np.cumsum([len(x) for x in forms])


def _search(shared, last: bool):
    found_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = shared.value
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            data = data.tobytes()
            for i, j in runs(offsets):
                own, text, ends = _formed(data, offsets[i:j + 1])
                spans = [[(x["first"], x["end"]) for x in s] for s in batch.column("spans").slice(i, j - i).to_pylist()]
                items = [set(x) for x in batch.column("items").slice(i, j - i).to_pylist()]
                found = strings.find(text)
                if found:
                    blanks = np.cumsum(np.frombuffer(text, np.uint8) == 32)
                    for at, s in found:
                        k = int(np.searchsorted(ends, at, side="right"))
                        first = int(blanks[at] - (blanks[ends[k - 1] - 1] if k else 0)) - 1
                        spans[k].append((first, first + s.count(b" ") - 1))
                        items[k].update(strings.items[s])
                base = batch.slice(i, j - i)
                if not last:
                    yield pa.RecordBatch.from_arrays(
                        [base.column("doc_id"), base.column("text"),
                         pa.array([[{"first": a, "end": z} for a, z in s] for s in spans], found_type),
                         pa.array([list(x) for x in items], pa.list_(pa.string()))], ["doc_id", "text", "spans", "items"])
                    continue
                merged = [_merge(s) for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [base.column("doc_id"), pa.array([len(w) for w in own], pa.int64()),
                     pa.array([[{"first": a, "end": z} for a, z in s] for s in merged], found_type),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    return task


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, z in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(z, merged[-1][1]))
        else:
            merged.append((a, z))
    return merged


def _passes(benchmark: DataFrame, item_id: str, item_text: str, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """Test strings for one pass over the documents each, and whether it is the last; each pass is bounded in size.

    The result of a pass must be written before the next one's strings are asked for, since its own are removed then.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text")).where("text is not null")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).toLocalIterator()
        shared = benchmark.sparkSession.sparkContext.broadcast(Strings([(r.name, r.text.encode()) for r in rows], window))
        yield shared, k == passes - 1
        if k < passes - 1:
            shared.destroy()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per document ``n_words``, the ``spans`` of words inside any test string and the ``items`` they come from.

    An item with fewer than ``window`` words is one test string; one without
    words, or with null text, has none. Spans count words from 0, end excluded, and
    are merged where they touch. A null item id reads as an empty name. Null texts
    have no words; repeated rows and null ids get results of their own.
    """
    passes = _passes(benchmark, item_id, item_text, window)
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumns({
        "spans": F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"), "items": F.expr("cast(array() as array<string>)")})
    kind = dict(found.dtypes)["doc_id"]
    for shared, last in passes:
        found = found.mapInArrow(_search(shared, last), f"doc_id {kind}, {'n_words bigint' if last else 'text string'}, "
                                                        "spans array<struct<first:bigint,end:bigint>>, items array<string>")
        if not last:
            found = materialize(found, "overlap")
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no test string of ``benchmark``."""
    def without(shared: Broadcast):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = column_bytes(batch.column(text))
                data, clean = data.tobytes(), np.ones(batch.num_rows, bool)
                for i, j in runs(offsets):
                    _, form, ends = _formed(data, offsets[i:j + 1])
                    clean[[i + int(np.searchsorted(ends, at, side="right")) for at, _ in shared.value.find(form)]] = False
                yield batch.filter(pa.array(clean))

        return task

    for shared, last in _passes(benchmark, item_text, item_text, window):
        docs = docs.mapInArrow(without(shared), docs.schema)
        if not last:
            docs = materialize(docs, "clean")
    return docs


def items_digest(items: Column) -> Column:
    """SHA-256 of sorted names joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)
