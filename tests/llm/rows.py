"""Small made-up tables with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "si", "to"]


def prose(seed: int, words: int) -> str:
    """Invented sentences of ten words."""
    draw = random.Random(seed)
    text = ["".join(draw.choices(SYLLABLES, k=3)) for _ in range(words)]
    return " ".join(word + "." * (k % 10 == 9) for k, word in enumerate(text))


def replaced(text: str, places: list[int]) -> str:
    """The text with other words at some places."""
    words = text.split()
    for k in places:
        words[k] = f"zz{k}"
    return " ".join(words)


#: NULL, empty and blank texts, a row without id, a repeated row, one long word and a very long text.
ODD = [(900, None), (901, ""), (902, " \n\t "), (None, "a row without an id"), (903, "said twice"), (903, "said twice"),
       (904, "x" * 50_000), (905, "long " * 60_000), (906, "é ü 漢字 \U0001f600 \x00 end")]


def documents(spark, rows):
    """doc_id and text, with further columns named like those the operators use inside."""
    extra = ("digest", "id", "n", "score", "kept", "shard", "seed")
    table = [(doc_id, text, *(f"extra {k}" for k in extra)) for doc_id, text in rows]
    return spark.createDataFrame(table, "doc_id long, text string, " + ", ".join(f"{name} string" for name in extra))
