"""SentencePiece ids of documents by N-best segmentation, and back to text.

The pieces that fit into a stretch of text form a lattice. A forward Viterbi pass
finds the best score of reaching each position; an A* search from the end uses
these scores as its heuristic. As they are exact, complete segmentations leave the
search in order of their total score, and it never opens a path that can't follow.

No piece spans two neighbouring characters that stand side by side in no piece, so
the lattice falls apart there, as it does before each word. A worker searches each
distinct part once, and puts a text's best segmentations together from those of its parts.
"""

from __future__ import annotations

import re
import zlib
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from operator import itemgetter, neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words that a worker keeps; beyond that it starts anew.
KEEP = 1_000_000
#: What a character that no piece covers costs beyond the worst piece that isn't all blanks.
UNKNOWN_COST = 10.0


class Segmenter(dict):
    """Best ids of each word, as little-endian 32-bit numbers, with their score and the lead over the runner-up.

    A text's ``n_best`` segmentations differ from its best one in few words. What follows the best segmentation
    of a word is searched only for these.
    """

    def __init__(self, model: str, n_best: int = 2):
        from sentencepiece import SentencePieceProcessor

        self.n_best, self.others = n_best, {}
        self.model = m = SentencePieceProcessor(model_file=model)
        ids = range(m.get_piece_size())
        plain = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.pieces = {m.id_to_piece(i): (i, m.get_score(i)) for i in plain}
        # Every ending of a piece, with the piece if it is one itself: where a string is no ending, longer ones aren't either.
        self.endings = {piece[i:]: self.pieces.get(piece[i:]) for piece in self.pieces for i in range(len(piece))}
        self.joined = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.unknown = min(s for piece, (_, s) in self.pieces.items() if piece.strip(BLANK)) - UNKNOWN_COST
        self.bytes = {int(m.id_to_piece(i)[1:-1], 16): i for i in ids if m.is_byte(i)}
        self.lattice = "", [0.0], [()]

    def forward(self, text: str) -> tuple[list[float], list]:
        """The best score of reaching each position and the pieces that end there.

        They depend on the text before a position alone, so what ``text`` shares with the one before is kept.
        """
        last, best, into = self.lattice
        same = 0
        for a, b in zip(text, last):
            if a != b:
                break
            same += 1
        del best[same + 1:], into[same + 1:]
        endings = self.endings
        for end in range(same + 1, len(text) + 1):
            top, edges, start = best[end - 1] + self.unknown, [], end - 1
            while start >= 0 and (part := text[start:end]) in endings:
                piece = endings[part]
                if piece:
                    number, score = piece
                    reach = best[start] + score
                    edges.append((reach, start, number, score))
                    if reach > top or start == end - 1:  # an unknown character counts only where no piece covers it
                        top = reach
                start -= 1
            if not edges or edges[0][1] != end - 1:
                edges.append((best[end - 1] + self.unknown, end - 1, -1, self.unknown))
            best.append(top)
            into.append(edges)
        self.lattice = text, best, into
        return best, into

    def nbest(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a normalised text, best first: total score and ids."""
        size, (best, into) = len(text), self.forward(text)
        # A state's total is reached by some complete path, so with n better ones known a state can be left out.
        # One of the states behind the best one is as good, and is followed without going through the agenda.
        found, order, better = [], 0, [best[size]] + [-np.inf] * (n - 1)
        agenda, least = [(-best[size], 0, size, 0.0, None)], better[-1]
        while agenda and len(found) < n:
            total, _, at, behind, path = heappop(agenda)
            while at:
                goal, follow = best[at], None
                for edge in into[at]:
                    reach = edge[0]
                    if reach == goal and not follow:
                        follow = edge
                    elif reach + behind > least:
                        insort(better, reach + behind, key=neg)
                        del better[n:]
                        least = better[-1]
                        order += 1
                        _, start, piece, score = edge
                        heappush(agenda, (-reach - behind, order, start, score + behind, (piece, start, path)))
                _, at, piece, score = follow
                behind += score
                path = piece, at, path
            ids = []
            while path:
                piece, start, path = path
                ids += (piece,) if piece >= 0 else self.spelled(text[start])
            found.append((-total, ids))
        return found

    def spelled(self, char: str) -> list[int]:
        """Ids of a character's bytes, or the unknown id where the model has none."""
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.model.unk_id()]

    def parts(self, word: str) -> list[str]:
        """The word cut where no piece spans two neighbouring characters."""
        joined = self.joined
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        parts = self.parts(word)
        if len(parts) > 1:
            ids, scores, leads = zip(*map(self.__getitem__, parts))
            found = self[word] = b"".join(ids), sum(scores), min(leads)
            return found
        first, *rest = self.nbest(word, 2)
        found = self[word] = np.array(first[1], "<u4").tobytes(), first[0], first[0] - rest[0][0] if rest else np.inf
        return found

    def after_best(self, words: list[str], ids: tuple[bytes], leads: tuple[float]) -> list[tuple[float, bytes]]:
        """The segmentations of a text that follow its best one: score lost and ids."""
        least = min(leads, default=np.inf)
        if least == np.inf or self.n_best < 2:
            return []
        # Changing one of the words that lose least gives enough segmentations, so no other word needs to change.
        places = [leads.index(least)] if self.n_best == 2 else nsmallest(self.n_best - 1, range(len(leads)), key=leads.__getitem__)
        ways = [(0.0, {})]
        for at in places:
            others = self.others.get(words[at])
            if others is None:
                others = self.others[words[at]] = self.after_best_of(words[at])
            ways += [(lost + more, {**changed, at: new}) for lost, changed in ways for more, new in others]
            ways = nsmallest(self.n_best, ways, key=itemgetter(0))
        found = []
        for lost, changed in ways[1:]:
            new = list(ids)
            for at, other in changed.items():
                new[at] = other
            found.append((lost, b"".join(new)))
        return found

    def after_best_of(self, word: str) -> list[tuple[float, bytes]]:
        """The same for one word."""
        parts = self.parts(word)
        if len(parts) > 1:
            ids, _, leads = zip(*map(self.__getitem__, parts))
            return self.after_best(parts, ids, leads)
        first, *rest = self.nbest(word, self.n_best)
        return [(first[0] - score, np.array(ids, "<u4").tobytes()) for score, ids in rest]

    def encode(self, texts: list[str]) -> list[tuple[bytes, float, float, list[tuple[float, bytes]]]]:
        """Ids of each whole text, their score, how much less the next best segmentation scores, and those that follow."""
        split = [WORD.findall(self.model.normalize(text)) for text in texts]
        if len(self) > KEEP:
            self.clear()
            self.others.clear()
        for word in sorted(set().union(*split).difference(self)):  # in this order words share most of their lattices
            self[word]
        found = []
        for words in split:
            ids, scores, leads = zip(*map(self.__getitem__, words)) if words else ((), (), (np.inf,))
            found.append((b"".join(ids), float(sum(scores)), min(leads), self.after_best(words, ids, leads)))
        return found


@lru_cache(maxsize=1)
def segmenter(model: str, n_best: int = 2) -> Segmenter:
    """The words this process has searched with the model file at ``model``."""
    return Segmenter(model, n_best)


def _lists(data: list[bytes]) -> pa.ListArray:
    """Each item's 32-bit numbers."""
    ends = np.cumsum([0, *map(len, data)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(data), "<u4").astype(np.int32)))


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", ids: bool = True,
                  n_best: int = 2) -> DataFrame:
    """The ``n_best`` segmentations of every whole text.

    Returns ``doc_id``, the best one's ``ids`` and, from the second on, the ``others`` with
    their ``score`` and ``ids`` (both unless ``ids`` is false), ``n_pieces``, ``score``,
    ``lead`` over the second-best segmentation of the document (null if it has no
    other), ``ids_crc32`` (over little-endian 32-bit numbers) and ``restored``:
    whether decoding the ids gives back the text. That fails only where the model's
    normaliser changes a text or the text holds the sign for a blank.

    ``model`` is a SentencePiece file readable on every worker. Pieces count by the
    scores stored in it, also in a model trained for merging. Null and empty texts
    have no pieces; every row gets a result of its own.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model, n_best)
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                texts = [x or "" for x in part.column("text").to_pylist()]
                data, scores, leads, others = zip(*own.encode(texts))
                numbers = [np.frombuffer(x, "<u4").astype(np.int32) for x in data]
                restored = [own.model.decode(n.tolist()) == t for n, t in zip(numbers, texts)]
                columns = {
                    "doc_id": part.column("doc_id"), "n_pieces": pa.array([len(n) for n in numbers], pa.int64()), "score": pa.array(scores, pa.float64()),
                    "lead": pa.array([None if x == np.inf else x for x in leads], pa.float64()),
                    "ids_crc32": pa.array(map(zlib.crc32, data), pa.int64()), "restored": pa.array(restored)}
                if ids:
                    columns["ids"] = _lists(data)
                    next_best = pa.StructArray.from_arrays(
                        [pa.array([score - lost for score, rest in zip(scores, others) for lost, _ in rest], pa.float64()),
                         _lists([x for rest in others for _, x in rest])], ["score", "ids"])
                    columns["others"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, others)]).astype(np.int32)), next_best)
                yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(task, f"doc_id {dict(docs.dtypes)['doc_id']}, n_pieces bigint, score double, lead double, "
                                 f"ids_crc32 bigint, restored boolean{', ids array<int>, others array<struct<score: double, ids: array<int>>>' if ids else ''}")


def decode_pieces(encoded: DataFrame, model: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and the ``text`` of each row's ``ids``; null ids give null text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = segmenter(model).model.decode
        for batch in batches:
            texts = [None if x is None else decode(x) if x else "" for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(task, f"doc_id {dict(rows.dtypes)['doc_id']}, text string")
