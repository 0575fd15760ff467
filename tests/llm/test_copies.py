"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshortage.llm import components, exact_dedup, repeated_passages, simhash


@pytest.fixture(scope="module")
def documents(spark, small_dir, odd_documents):
    real = spark.read.parquet(f"{small_dir}/documents.parquet").select((F.col("doc_id") + 100).alias("doc_id"), "text")
    return real.unionByName(odd_documents.select("doc_id", "text")).cache()


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)], ids=["digest", "colliding digest"])
def test_exact_copies(documents, digest):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = exact_dedup.exact_duplicates(documents, digest=digest).collect()
    assert {tuple(r) for r in found} == {
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in texts.items()}
    assert len(found) == len(texts)


def test_near_copies(documents):
    marks = {r["doc_id"]: simhash.fingerprint(r["text"], 4) for r in documents.collect()}
    ids = sorted(marks)
    prints = np.array([marks[i] for i in ids], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    group = {}
    for start, i in enumerate(ids):
        todo = [] if i in group else [start]
        while todo:
            at = todo.pop()
            if ids[at] not in group:
                group[ids[at]] = i
                todo += np.flatnonzero(near[at]).tolist()
    found = simhash.near_duplicates(documents).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in found} == marks
    assert marks[0] == marks[1] == marks[2] == 0


def test_fingerprints_of_one_crowded_bucket_stay_linked(spark, monkeypatch):
    """A chain of fingerprints, one bit apart, cut into many cells is one component."""
    monkeypatch.setattr(simhash, "_CELL", 4)
    chain = [(1 << n) - 1 for n in range(40)]
    marks = spark.createDataFrame([(f, i) for i, f in enumerate(chain)], "fingerprint long, id long")
    found = components.connected_components(simhash.close_pairs(marks, 4)).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(40)}


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(30)]
    star = [(100, i) for i in range(101, 120)]
    links = spark.createDataFrame([*path, *star, (200, 200), (None, 3)], "u long, v long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("sizes", [{}, {"part_bytes": 100_000, "common": 2}], ids=["usual", "common anchors"])
def test_repeated_passages(documents, sizes):
    texts = sorted((r["doc_id"], (r["text"] or "").encode()) for r in documents.collect())
    first, expected = {}, {}
    for i, data in texts:
        covered = np.zeros(len(data), dtype=bool)
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                covered[s:s + 50] = True
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~covered])
    found = repeated_passages.remove_repeats(documents, bucket_bytes=50_000, **sizes).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    for r in found:
        assert r["n_bytes"] - sum(s["end"] - s["start"] for s in r["spans"]) == len(r["kept"])


def test_a_line_in_many_documents_does_not_gather_in_one_bucket():
    """Single stretches around a common line differ, those within it stay with one document."""
    line = b"a made-up line of sixty bytes that stands in every document."
    texts = [hashlib.sha256(b"%d" % i).hexdigest()[:20].encode() + line for i in range(500)]
    count = len(texts[0]) - 49
    (docs, starts, content, _), covered = repeated_passages.split_fragments(
        np.arange(500), np.zeros(500, dtype=np.int64), np.full(500, count), np.frombuffer(b"".join(texts), np.uint8), 50)
    assert np.unique(content, return_counts=True)[1].max() < 20
    assert docs[starts >= 20].tolist() == [0] * 11
    ids, begin, runs = covered
    assert set(ids[begin + runs == count].tolist()) == set(range(1, 500))


def test_empty_tables(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    assert repeated_passages.remove_repeats(no_documents).count() == 0


def test_repeated_passages_keep_rows_without_id(spark):
    passage = "a made-up passage that is long enough to count as repeated text"
    rows = [(1, passage), (None, passage), (None, None), (2, passage + "!"), (2, None)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert kept == [(0, ""), (0, passage), (1, passage), (2, ""), (2, "!")]
