"""Repeated word windows against comparing every window of every document."""

import hashlib
import random

import numpy as np
import pytest

from rxshortage.llm import jobs, word_windows


def brute_force(texts: dict[int, str], size: int) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and the text that stays, by document id."""
    first, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        covered = np.zeros(len(words), dtype=bool)
        for s in range(len(words) - size + 1):
            if first.setdefault(tuple(words[s:s + size]), i) < i:
                covered[s:s + size] = True
        out[i] = (len(words), int(covered.sum()), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    return out


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 20_000, "bucket_bytes": 5_000}], ids=["usual", "small tasks"])
def test_removed_words(spark, small_dir, odd_documents, sizes):
    """Documents of all kinds, and a made-up line that stands in many of them."""
    rng, line = random.Random(3), "a made-up line of nine words in every document "
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(30)) + " " + line * (1 + i % 2) for i in range(300)]
    made = spark.createDataFrame([(1000 + i, t + " x\v" + texts[i // 2]) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 5000 as doc_id", "text").unionByName(
        odd_documents.select("doc_id", "text")).unionByName(made)
    expected = brute_force({r["doc_id"]: r["text"] for r in docs.collect()}, 13)
    found = word_windows.remove_repeats(docs, **sizes).collect()
    assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept"]) for r in found} == expected
    assert len(found) == len(expected)


def test_rows_without_or_with_repeated_id(spark, no_documents):
    passage = " ".join(f"made-up{i}" for i in range(15))
    rows = [(1, passage), (None, passage), (None, None), (2, passage + " end"), (2, "start " + passage), (2, None), (1, passage)]
    found = word_windows.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [
        (0, ""), (0, passage), (1, passage), (1, passage), (2, ""), (2, "end"), (2, "start")]
    assert word_windows.remove_repeats(no_documents).isEmpty()


def test_the_job_counts_and_digests(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    expected = brute_force({r["doc_id"]: r["text"] for r in docs.collect()}, 13)
    assert {tuple(r) for r in jobs.windows_removed(spark, odd_dir).collect()} == {
        (i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in expected.items()}


def test_common_groups_rank_last():
    """Windows around a line that stands everywhere do not belong to the line's word groups."""
    line = b"this line of eight words stands in all"
    texts = [b" ".join(b"%d-%d" % (i, k) for k in range(8)) + b" " + line for i in range(200)]
    words = word_windows._Words(texts)
    groups, counts = np.unique(words.groups, return_counts=True)
    _, windows, least = words.runs(13, groups[counts == 200])
    assert windows.sum() == 200 * 4
    assert np.unique(least, return_counts=True)[1].max() == 1
