"""Small made-up corpora with odd rows: nulls, empty texts, repeats, and columns named like the results."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, score string, leaks int"


def sentence(rng: random.Random, words: int, syllables: str = "ba ke li mo nu ra si to vu ze") -> str:
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 80, 120, 200, 40)]
    near = []
    for text in base * 6:
        words = text.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    short = ["one", "One", "two words", "", None, "   \n", "...", "\x00", "é è", base[0].upper()]
    return base + near + short + base[:2] + [base[3] + " " + sentence(rng, 3000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "xx", None, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, None, None, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
