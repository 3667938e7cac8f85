"""Small corpora for the tests.  All texts are made up, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """A table of documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, None, None if i % 7 == 3 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \t\n", "one", "one two", "é ü ß 😀", "word " * 3000, "x" * 50_000]
