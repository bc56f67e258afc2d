"""Small document tables with odd rows; all texts, addresses and credentials in these tests are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, key long, size int, level int, part int, row string"


@pytest.fixture
def docs(spark):
    """Rows to a table whose extra columns carry names that operators might use themselves."""

    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, f"site{(i or 0) % 3}", 1, None, 2, 3, "x") for i, t in rows], SCHEMA)

    return make


@pytest.fixture
def prose():
    """A function that writes ``n`` random words from a seed."""

    def write(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))

    return write
