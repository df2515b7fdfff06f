"""A small corpus made up for the tests: prose of invented words with copies, shared lines and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, n_words long, size long, "
          "component long, line string, spans string, bucket long, trusted string, carried string, times int")


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstuvé", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    menu, passage = "Home | About | Contact", prose(30)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One two three four", "one two three four", "a\x0bb\x0cc\rd", "\n\n", "###\n###\n$$$ $$$"]
    for i in range(60):
        lines = [prose(rng.randint(3, 60)) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), ["  " + menu, menu.upper() + "\t", menu][i % 3])
        if i % 7 == 0:
            lines.append(prose(5) + " " + passage + " " + prose(5))
        texts.append("\n".join(lines))
    longest = prose(30_000)
    texts += [longest, longest + " more", prose(12) + " " + " ".join(["again and again it says"] * 20)]
    for i in (12, 20, 33):
        words = texts[i].split(" ")
        texts += [texts[i], texts[i].upper(), " ".join(words[:-1]), " ".join(words[: len(words) * 4 // 5]), texts[i].replace(" ", "  ")]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    order = list(range(1, len(made_up_texts()) + 1))
    random.Random(3).shuffle(order)
    return dict(zip(order, made_up_texts()))


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """Documents with further columns, null in some rows, whose names the operators use themselves."""
    sources = ["web", "books", None, "code", "", "web"]
    rows = [(i, t, sources[i % 6], None if i % 5 == 0 else "en", len(t or ""), None, 1, i, "x", None, 3, "t", None, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
