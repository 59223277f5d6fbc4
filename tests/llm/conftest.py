import os

import pytest
from pyspark.sql import functions as F

WORDS = "the sea rose over old stones while two small boats kept their slow course home and nobody on the pier said a word about it".split()


def passage(start: int, n: int) -> str:
    """Made-up prose: words in an order that repeats only after thousands of them."""
    return " ".join(WORDS[(start * 7 + k * k + k // 5) % len(WORDS)] + str((start + k) % 97) for k in range(n))


# Rows made up for the tests: nulls, empty and blank texts, copies, near copies and shared passages.
TEXTS = [
    None, "", "  \n\t ", "word", "Word", "  two   words ", "%%% 123 --", passage(1, 60), passage(1, 60).upper(), passage(1, 60),
    passage(1, 58) + " new end", passage(2, 30) + " " + passage(1, 25), passage(3, 10) + " " + passage(3, 40) + " " + passage(3, 40),
    passage(4, 3000), "don't STOP\u00a0now \u00c5ngstr\u00f6m \u2581x\u2581 \ufb01n <|endoftext|> a\u0301", "x" * 5000, passage(2, 30),
]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(TEXTS))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The rows with null columns and extra columns whose names the operators use themselves."""
    rows = [(k, text, ["b", None, "a"][k % 3], None, 7) for k, text in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, size int")
    return frame.withColumns({name: F.lit("other") for name in ("kept", "count", "lane", "place", "portion", "member", "key", "rate")}).repartition(3)


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
