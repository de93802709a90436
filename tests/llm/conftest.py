"""Rows that these tests make up: ordinary, repeated, null, empty and very long texts, and a clashing column."""

from __future__ import annotations

import random

import pytest

WORDS = "the of anon élan größe niño was to it in mail tree river stone cloud Glass Paper, light. night, ñandú".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice(["", "", "s", "er", "ing"]) + pick.choice([" "] * 12 + ["\n", "  "])
                   for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    shared = "This line stands in many documents."
    found = [prose(i, 20 + 7 * i) for i in range(30)]
    found += [prose(100 + i, 60) + "\n " + shared.upper() + "\t\n" + prose(200 + i, 5) for i in range(12)]
    found += [None, "", " ", "\n\n", "\x1c \x85x", "one", "one two", prose(5, 55), prose(5, 55),
              "a  b   c \n d\t\te  ", "it's <|endoftext|> we'll <|startoftext|>x", "١٢٣ 12345 ½ 中文字符 \U0001f600!", prose(9, 20_000)]
    return found


@pytest.fixture
def docs(spark, texts):
    rows = [(i, t, "host", "clash", 0) for i, t in enumerate(texts)] + [(7, texts[7], None, None, None), (None, "lost id", "x", "y", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string, kept int")


@pytest.fixture
def no_docs(docs):
    return docs.where("false")
