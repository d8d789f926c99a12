"""Texts made up for the tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "to", "mi", "ren", "sol", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
