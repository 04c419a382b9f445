import os
import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, score string, node string"


def sentence(rng: random.Random, words: str, n: int) -> str:
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Invented texts: two languages, copies, repeats, no text, no key, marks, one very long text, columns with busy names."""
    rng = random.Random(5)
    english = "the of and to in house water garden walk Talk light it is that river"
    french = "le la de et un maison jardin été forêt être les des que pour élève"
    rows = [(i, sentence(rng, english if i % 2 else french, 60 + i), "en" if i % 2 else "fr", "s", "x", "y") for i in range(80)]
    rows += [(100 + i, rows[3][1], "en", "s", None, "y") for i in range(5)]  # exact copies
    rows += [
        (200, None, "en", None, None, None),
        (201, "", None, "s", "x", "y"),
        (202, " \n\t ", "en", "s", "x", "y"),
        (203, "12 34 !!! ###", None, "s", "x", "y"),
        (204, "Only\x0btwo", "en", "s", "x", "y"),
        (205, sentence(rng, english, 30_000), "en", "s", "x", "y"),
        (206, "a  b\n c don't É́ ½² <|endoftext|> 😀😀\r\n x", "en", "s", "x", "y"),
        (207, "same line\nsame line\n\nsame line again and again and again", "en", "s", "x", "y"),
        (None, "no key at all", "en", "s", "x", "y"),
    ]
    return rows + rows[:2]  # repeated rows


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
