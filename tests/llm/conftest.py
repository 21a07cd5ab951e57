"""Documents for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

# All texts are made up for the tests.
ODD = [None, "", " \t\n", "one", "two words", "a\nb", "é" * 30, "x" * 5000, "word " * 3000]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, prose, exact copies, copies with a changed word, and a shared passage."""
    base = [prose(i) for i in range(30)]
    edited = [b.replace(b.split()[30], "changed", 1) for b in base[:10]]
    passage = prose(999, 50)
    shared = [f"{prose(100 + i, 8)} {passage} {prose(200 + i, 8)}" for i in range(8)]
    return [*ODD, *ODD, *base, *base[:5], *edited, *shared, "ab" * 300]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as rows with extra columns that operators might use themselves."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", i, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, digest string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("doc_id < 0")
