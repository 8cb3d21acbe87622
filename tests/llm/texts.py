from __future__ import annotations

import random


def made_up_text(seed: int, words: int) -> str:
    """Words of random letters, made up for the tests, in sentences of ten."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice("abcdefghinorst") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(parts)) + "."
