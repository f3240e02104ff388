"""Rows made up for the tests of corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, label string"


def words(seed: int, count: int, letters: str = "abdefgilmnorst") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(count)]


def documents(spark, texts, ids=None, langs=None, sources=None):
    """A documents table with three more columns whose names may clash."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, t, langs[k] if langs else None, sources[k] if sources else None, len(t or ""), f"r{k}", k, "x")
        for k, (i, t) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, SCHEMA)


#: Made-up odd texts: null, empty, blanks, one word, control characters.
ODD = [None, "", " \t\n", "word", "word", "\x01 a. b\n\x01", "ÄÖ ß é", "1234 ...", "x" * 50_000, "a b " * 20_000]
