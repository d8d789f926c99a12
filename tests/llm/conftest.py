"""Small document tables made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import os

import pytest
from made_up import prose

SCHEMA = "doc_id bigint, text string, kept boolean, part int, fingerprint string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Repeats, near-copies, a long text, nulls and empty texts; the other columns clash with names operators use."""
    base, long = prose(1, 120), prose(2, 6000)
    texts = [base, None, "", base, prose(3, 60) + " " + base[:300], long, base.replace("ka", "to", 1), " \n\t ", "a", "!" * 400,
             prose(4, 30) + "\n" + prose(4, 30), long[5000:9000], "Ünïcode 漢字 " * 9 + "<|endoftext|> don't  stop ", prose(5, 9)]
    return [(10 * i, t, None, 1, "x") for i, t in enumerate(texts)] + [(30, base, True, None, None), (None, prose(6, 40), False, 2, "y")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
