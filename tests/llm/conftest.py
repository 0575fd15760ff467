import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column but the id, blank and long texts, ties, and
    extra columns named like those the operators add."""
    line = "the quick brown fox jumps over the lazy dog and runs away from the farm . "
    texts = [None, "", "   \n\t", "word", line * 3, line * 3, line * 3 + "again", "x" * 5000, line * 400,
             "Über café \U0001F600 中文 <|endoftext|> end", line * 3]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", 1.5, 7, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, size int, kept string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where(F.lit(False))
