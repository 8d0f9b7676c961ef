"""Invented texts for tests."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "bel", "ni", "do"]


def prose(seed: int, words: int) -> str:
    """Invented words in sentences of ten."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(made))
