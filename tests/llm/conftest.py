import os
import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    # Names that the operators use themselves.
    T.StructField("text_key", T.StringType()), T.StructField("n_words", T.StringType()),
    T.StructField("row", T.StringType()), T.StructField("kept", T.StringType())])


def prose(seed: int, words: int) -> str:
    """Words made up for the tests, with a capital, commas and line breaks here and there."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(["ba", "do", "ki", "ma", "ru", "sé", "ta"])
                       for _ in range(rng.randint(1, 5)))
        out.append(word.capitalize() if rng.random() < 0.1 else word)
        out.append(rng.choice([" "] * 15 + [", ", "\n"]))
    return "".join(out)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` pairs, with extra columns."""
    def make(pairs):
        return spark.createDataFrame(
            [(i, t, None, "host" if i else None, "a", "b", "c", "d") for i, t in pairs],
            SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_pairs():
    """NULL ids and texts, empty and blank texts, repeated rows, copies, a long text."""
    long = prose(1, 30_000)
    return [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"),
            (None, prose(2, 90)), (5, prose(2, 90)), (6, long), (7, long), (8, prose(3, 120)),
            (8, prose(3, 120)), (9, "x" * 100_000), (10, " \x00 %zz \\u12 ,,, 😀 é")]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
