"""Small document tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"en": ["the", "ing", "er", "and", "wh", "sh"], "fr": ["eau", "tion", "é", "oi", "ç", "qu"]}


def prose(lang: str, words: int, seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(SYLLABLES[lang], k=chosen.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source, score): plain, null, empty, long, repeated and strange texts."""
    plain = [(i, prose("en" if i % 3 else "fr", 20 + i, i), "en" if i % 3 else "fr", f"s{i % 4}", "x") for i in range(40)]
    same = prose("en", 60, 99)
    words = same.split()
    return plain + [
        (40, None, "en", None, None),
        (41, "", None, "s1", "x"),
        (42, " \n\t ", "fr", "s1", "x"),
        (43, same, "en", None, "x"),
        (44, same, "en", "s2", "x"),
        (45, " ".join([*words[:-1], "changed"]), "en", "s2", "x"),
        (46, "x" * 30_000, None, "s3", "x"),
        (47, prose("fr", 20_000, 7), "fr", "s3", "x"),
        (48, "12345 !!! ???", "en", "s3", "x"),
        (49, "Hello<|endoftext|>WORLD it's Ünïcode 日本 👍 ½", None, "s3", "x"),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows above; ``score`` has the name of a column that some operators add."""
    return spark.createDataFrame(odd_rows(), "doc_id long, text string, lang string, source string, score string").repartition(3).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
