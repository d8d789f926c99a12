"""Token ids, counts and segmentations against the libraries, exhaustive search and round trips."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridelake.llm.queries import document_pieces
from stridelake.llm.segmentation import Segmenter, decode_pieces, encode_pieces
from stridelake.llm.token_counts import token_counts
from stridelake.llm.token_files import Boundaries, token_index, write_tokens
from stridelake.llm.tokens import SPACE, PieceIds


def test_boundaries_select_every_end():
    ends = np.cumsum(np.random.default_rng(3).integers(0, 3000, 2000) * (np.arange(2000) % 7 > 0))
    coded = Boundaries.of(ends)
    assert [coded.select(k) for k in range(len(ends))] == ends.tolist() == coded.all(len(ends)).tolist()
    assert 8 * (len(coded.low) + len(coded.high)) < 14 * len(ends)


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    library, own = Tokenizer.from_file(tokenizer), PieceIds(tokenizer)
    for a, b in itertools.product(SPACE + "\x1c​'é9.x", repeat=2):
        text = f"x{a}{b}don't{b} 12{a}\n{a} ."
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mixed_pieces_give_the_ids_of_whole_texts(tokenizer):
    library, own = Tokenizer.from_file(tokenizer), PieceIds(tokenizer)
    parts = ["a", "Zé", "ß", "ɏ", "×", "7²", "漢", "😀", "\u0301", " ", "\n", "\n\n", "'", "'ll", "n't", "-_", "<|", "|>", "<|endoftext|>", " the", "\x00", "\xad"]
    for chosen in np.random.default_rng(5).choice(parts, (20_000, 6)):
        text = "".join(chosen)
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_written_tokens_read_back(docs, rows, tokenizer, tmp_path):
    write_tokens(docs, str(tmp_path / "tokens"), tokenizer)
    found = sorted(token_index(docs.sparkSession, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    library, at = Tokenizer.from_file(tokenizer), 0
    want = {}
    for key, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[key] = len(ids), zlib.crc32(ids.tobytes())
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, *want[r.doc_id])
        at += r.n_tokens


def test_counts_equal_the_library(docs, rows, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    want = [(k, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 1024) for k, t, *_ in rows]
    assert sorted(map(str, map(tuple, token_counts(docs, tokenizer).collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("word", ["▁hello", "▁▁to", "▁été", "▁a漢z", "thethe"])
def test_segmentations_come_in_order_of_score(piece_model, word):
    own, found = Segmenter(piece_model), []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [own.pieces.get(word[a:b], (0, own.unknown) if b - a == 1 else None) for a, b in zip(edges, edges[1:])]
        if all(parts):
            found.append(sum(score for _, score in parts))
    assert np.allclose([score for score, _ in own.nbest(word, 6)], sorted(found, reverse=True)[:6])


@pytest.mark.parametrize("n_best", [1, 2, 5])
def test_texts_have_their_next_best_segmentations(spark, piece_model, n_best):
    """Those of a whole text, searched as one lattice, are those put together from its words."""
    texts = ["hello to the thing", "the the", "a漢z été", ""]
    whole = Segmenter(piece_model)
    found = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), piece_model, n_best=n_best).collect()
    for r in found:
        want = whole.nbest(whole.model.normalize(texts[r.doc_id]), n_best)
        assert np.allclose([r.score, *(x.score for x in r.others)], [score for score, _ in want])
        assert len({tuple(r.ids), *(tuple(x.ids) for x in r.others)}) == len(want)
        assert all(whole.model.decode(x.ids) == texts[r.doc_id] for x in r.others)


def test_pieces_decode_to_the_text(docs, rows, piece_model):
    encoded = encode_pieces(docs, piece_model)
    assert all(r.restored for r in encoded.collect())
    assert sorted(map(str, ((r.doc_id, r.text) for r in decode_pieces(encoded, piece_model).collect()))) == sorted(str((k, t or "")) for k, t, *_ in rows)


def test_document_pieces_return_the_ids(spark, docs, rows, piece_model, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_pieces(spark, str(tmp_path))
    assert all(len(r.ids) == r.n_pieces for r in found.collect())
    assert sorted(map(str, map(tuple, decode_pieces(found, piece_model).collect()))) == sorted(str((k, t or "")) for k, t, *_ in rows)


def test_empty_tables(none, tokenizer, piece_model, tmp_path):
    write_tokens(none, str(tmp_path / "none"), tokenizer)
    assert token_index(none.sparkSession, str(tmp_path / "none")).collect() == []
    assert token_counts(none, tokenizer).collect() == encode_pieces(none, piece_model).collect() == []
