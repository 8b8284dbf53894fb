"""Texts made up for the tests: ordinary, odd and repeated ones."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None, "", " \t\n\r\x0b\x0c ", "one", "One two three four", "a b c d e", "A B C D E", "\n\nx\n\nx\n", "é ü ñ 漢字   　 end",
    "same " * 300, "x" * 5000, "# * $ % & | < >", "line one here\nline one here\nline two\n line one here",
]


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng: random.Random, text: list[str], share: float) -> list[str]:
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text]


def documents(seed: int = 1, families: int = 12, copies: int = 12) -> list[tuple[int, str | None]]:
    """(doc_id, text): odd texts, and families of exact and near copies in shuffled order."""
    rng = random.Random(seed)
    texts = list(ODD_TEXTS) + ODD_TEXTS[:6]
    for _ in range(families):
        base = words(rng, rng.randrange(20, 300), 5000)
        texts += [" ".join(changed(rng, base, rng.choice([0, 0.01, 0.02, 0.04, 0.06]))) for _ in range(copies)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]
