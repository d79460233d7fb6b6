import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    from revledger.llm.packing import read_ranks

    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def special():
    from revledger.llm.packing import read_special

    return read_special(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and blank texts, repeated rows, ties, a very long text, clashing extra columns."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a"),
        (2, "The  quick brown fox jumps\tover the lazy dog near the river bank today", "en", "a"),
        (2, "The  quick brown fox jumps\tover the lazy dog near the river bank today", "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, " \n\t", "fr", "b"),
        (6, long, "en", "a"),
        (7, long + " end", "en", None),
        (8, "12345 !!! ???", "fr", "c"),
        (9, "É été <|endoftext|>  \x1c  don't stop", "fr", "c"),
        (10, "x" * 30_000, None, "c"),
        (11, "one", "en", "c"),
        (12, "ONE", "en", "c"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    df = spark.createDataFrame(rows, schema)
    for name in ("score", "row", "kept", "print", "part", "slot", "n"):
        df = df.selectExpr("*", f"doc_id as {name}")
    return df
