import os

import pytest

#: Made up for the tests: null, empty and blank texts, repeats, other scripts, a very long text.
ODD_TEXTS = [None, "", "  \n\t ", "one two", "one two", "Ünïted Straße, it's 42!", "日本語 text \x00 \x1c\x7f", "a b   c",
             "<|endoftext|> x<|startoftext|>y", "!!! ??? 123", "word " * 30_000, "same line again\n" * 40]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null and a repeated row, and extra columns named like the operators' own."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS)] + [(3, "one two", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def tokenizer_text(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_text("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_text("word_bpe_49k.json")
