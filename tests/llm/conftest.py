import random

import pytest

SCHEMA = "doc_id long, text string, score double, `a b` string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: copies, near copies, shared lines, nulls, empty and
    long texts, repeated ids, and columns that clash with results."""
    rng = random.Random(1)
    base, shared = sentence(rng, 80), "This line stands in many documents."
    words = base.split()
    near = " ".join([*words[:40], "changed", *words[41:]])
    texts = [base, near, base.upper(), base.replace(" ", "  \n"), None, "", " ", "\n\n", "é ß 日本 👩‍👧", "one two", "one two", f"{shared}\nown {sentence(rng, 9)}",
             f"  {shared.upper()}\t\nother {sentence(rng, 9)}\n{shared}", sentence(rng, 30_000), "x" * 50_000, "a\x1cb\x00c <|endoftext|> d", sentence(rng, 60)]
    rows = [(i, text, 0.5, "kept") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None), (None, None, None, None)]


@pytest.fixture()
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
