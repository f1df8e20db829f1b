import os

import pytest

#: Made-up texts for the tests: nulls, empty and long texts, repeated rows and a clashing column.
LONG = " ".join(f"word{n % 977} and{n % 13}" for n in range(20_000))


@pytest.fixture
def odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "12 34"), (5, LONG), (6, "one two three"), (6, "one two three"), (None, "no id here")]
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, id string")


@pytest.fixture
def no_rows(odd_rows):
    return odd_rows.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
