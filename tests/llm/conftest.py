import os

import pytest

#: Made up for the tests: empty, missing, repeated, odd and very long texts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "same text twice",
    "same text twice",
    "It's  O'Neil 's   café café \x1c!\x1c! <|endoftext|>x<|startoftext|> ΣΣ 12345",
    "你好世界" * 400,
    "word, " * 60_000,
    "x" * 5_000 + "\t\t \n  y",
    "\U0001f600 \U0001f468‍\U0001f469 ### *** | & <b>",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with extra columns whose names clash with those that operators use inside."""
    rows = [(i, text, "key", "value") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, value string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(spark):
    folder = os.environ["TEST_DATA_DIR"]
    return spark.read.parquet(f"{folder}/sf0.001/documents.parquet")
