"""Texts made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, node long"


def invented(words: int, seed: int, letters: str = "abcdeghilnorst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(words))


def frame(spark, texts: list[str | None], langs: list[str | None] | None = None):
    """Documents with these texts; two more columns carry names that operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, "s", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t", "a", "ß", "!!! ---", "word " * 30_000, "x" * 5_000, "twice the same", "twice the same"]
