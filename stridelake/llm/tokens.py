"""Token ids of whole texts from a Hugging Face tokenizer file, with one call for each distinct piece of text.

A byte-level BPE tokenizer works within words. A text cut before a run of white
space, or between letters or digits and other signs, gives the same ids cut or
whole, so a worker encodes each distinct piece once and keeps its ids.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Characters of the Unicode property White_Space.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
pieces = PIECE.findall
#: Pieces whose ids a worker keeps; beyond that it starts anew.
KEEP = 700_000

#: Latin letters, all of them of the Unicode property Letter, and ASCII signs that are neither letter, digit nor blank.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
#: A byte-level tokenizer never merges across these places: between a word and a sign, and after a line end before a word.
PARTS = re.compile(f"(?<=[{LETTERS}0-9])(?=[{SIGNS}])|(?<=\\A\n)(?=[{LETTERS}])")
WORD = re.compile(f" ?[{LETTERS}]+")
#: Byte-level vocabularies write bytes that don't show as the characters from 256 on, in their order.
_HIDDEN = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class PieceIds(dict):
    """Ids of each piece of text as little-endian 32-bit numbers; an absent piece is encoded when asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"\Z.")
        cut = tokenizer.pre_tokenizer
        self.plain = (tokenizer.normalizer is None and isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex
                      and not cut.add_prefix_space)

    def encoded(self, piece: str) -> bytes:
        """The ids of a piece. Single words go straight to the tokenizer's merges, which takes half the time."""
        if self.plain and not self.added.search(piece):
            if WORD.fullmatch(piece):
                shown = piece.encode().decode("latin-1").translate(_HIDDEN)
                return np.array([t.id for t in self.merge(shown)], "<u4").tobytes()
            parts = PARTS.split(piece)
            if len(parts) > 1:
                return b"".join([self.encoded(x) if WORD.fullmatch(x) else self[x] for x in parts])
        return np.array(self.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encoded(piece)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, 4 bytes each."""
        if len(self) > KEEP:
            self.clear()
        return b"".join(map(self.__getitem__, pieces(text)))


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """The pieces that this process has encoded with the tokenizer file at ``path``."""
    return PieceIds(path)
