"""Byte-level BPE against the tokenizers library, on whole texts and on forced splits."""

import random

import pytest
from tokenizers import Tokenizer

from rxshortage.llm import byte_bpe, token_counts

# Made-up fragments that stress the split pattern: blanks, contractions, symbols, special strings.
FRAGMENTS = ["a", "ab", "e", "the", "ing", " ", "  ", "\n", "'s", "'", "re", "é", "中文", "\U0001F600", "!", "?!", "1", "23",
             "<|endoftext|>", "\t", "==", " ", "aaaaaaa", "-----", "         "]


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


def test_small_leaves_give_the_same_tokens(library, vocabulary_path):
    bpe = byte_bpe.ByteBPE(byte_bpe.read_definition(vocabulary_path), leaf_bytes=50)
    draw = random.Random(3)
    for _ in range(1500):
        some = draw.sample(FRAGMENTS, draw.choice([2, 5, 20]))
        text = "".join(draw.choice(some) for _ in range(draw.randint(0, 300)))
        expected = library.encode(text, add_special_tokens=False).ids
        ids = bpe.encode(text)
        assert ids.tolist() == expected
        assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)
        assert token_counts.count_long(bpe, text, chunk=60, overlap=8) == len(expected)


def test_documents(odd_documents, no_documents, library, vocabulary_path):
    definition = byte_bpe.read_definition(vocabulary_path)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_documents, definition), definition)
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(odd_documents, definition, chunk=1000).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    rows = decoded.collect()
    assert len(rows) == len(texts) == len(counts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text and row["n_tokens"] == len(row["ids"]) == counts[row["doc_id"]]["n_tokens"]
        assert counts[row["doc_id"]]["n_bytes"] == len(text.encode())
    assert byte_bpe.encode_documents(no_documents, definition).count() == 0
    assert token_counts.count_tokens(no_documents, definition).count() == 0
