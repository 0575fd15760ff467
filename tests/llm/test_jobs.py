"""Corpus jobs on rows with nulls and odd texts, against results worked out without the library."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxshortage.llm import jobs


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


@pytest.fixture(scope="module")
def texts(documents):
    return {i: r["text"] or "" for i, r in documents.items()}


@pytest.fixture(scope="module")
def encoded(texts, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    return ids, {i: tokenizer.decode(own, skip_special_tokens=False) for i, own in ids.items()}


def test_encode_round_trip(spark, odd_dir, encoded):
    ids, decoded = encoded
    found = jobs.encode_round_trip(spark, odd_dir).collect()
    assert {tuple(r)[:4] for r in found} == {
        (i, len(own), sha256(",".join(map(str, own))), sha256(decoded[i])) for i, own in ids.items()}


def test_one_row_group_is_encoded_by_many_tasks(spark, tmp_path):
    digits = F.concat(*[F.sha2(F.concat("id", F.lit(f" {i}")), 256) for i in range(8)])  # made-up text
    rows = spark.range(0, 16_000, 1, 1).select(F.col("id").alias("doc_id"), digits.alias("text"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.encode_round_trip(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 1 and sum(r["count"] for r in found) == 16_000


def test_token_totals(spark, odd_dir, texts, encoded):
    assert {tuple(r) for r in jobs.token_totals(spark, odd_dir).collect()} == {
        (i, len(texts[i].encode()), len(own), len(own) > 512) for i, own in encoded[0].items()}


def test_exact_copies(spark, odd_dir, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    assert {tuple(r) for r in jobs.exact_copies(spark, odd_dir).collect()} == {
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in texts.items()}


def test_near_copies(spark, odd_dir, texts):
    """Fingerprints bit by bit, and groups by walking through all close pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def fingerprint(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    ids = sorted(texts)
    prints = np.array([fingerprint(texts[i]) for i in ids], dtype=np.uint64)
    group: dict[int, int] = {}
    for start in range(len(ids)):
        todo = [] if start in group else [start]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = ids[start]
                todo += np.flatnonzero(np.bitwise_count(prints ^ prints[at]) <= 4).tolist()
    assert {tuple(r) for r in jobs.near_copies(spark, odd_dir).collect()} == {
        (i, f"{int(prints[at]):016x}", group[at]) for at, i in enumerate(ids)}


def test_passages_removed(spark, odd_dir, texts):
    first, expected = {}, set()
    for i in sorted(texts):
        data = texts[i].encode()
        covered = np.zeros(len(data) + 1, dtype=bool)
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                covered[s:s + 50] = True
        kept = bytes(b for b, c in zip(data, covered) if not c)
        runs = int((covered[:-1] & ~covered[1:]).sum())
        expected.add((i, len(data), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in jobs.passages_removed(spark, odd_dir).collect()} == expected


def test_source_mix(spark, odd_dir, documents, texts):
    """Targets share 150 percent of all words by weight; none exceeds twice its source."""
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    total = Counter()
    for i, r in documents.items():
        total[r["source"]] += sizes[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    left, open_, target = 1.5 * sum(total.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * total[s]} or open_
        for s in full:
            target[s] = min(share[s], 2.0 * total[s])
            left -= target[s]
        open_ -= full
    taken = Counter()
    for r in jobs.source_mix(spark, odd_dir).collect():
        source = documents[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], total[source])
        assert math.isclose(r["target"], target[source], rel_tol=1e-9, abs_tol=1e-6) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= max(5, 0.01 * target[s]) for s in order)


@pytest.mark.parametrize("job, label, folds, fold, limit", [
    (jobs.quality_scores, "quality", 3, 1, 0.5), (jobs.toxicity_scores, "toxic", 4, 2, 0.3)], ids=["quality", "toxicity"])
def test_scores_hold_out_their_fold(spark, odd_dir, documents, job, label, folds, fold, limit):
    truth = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    found = {r["doc_id"]: r for r in job(spark, odd_dir).collect()}
    assert set(found) == set(documents)
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % folds == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit)
    right = [found[i]["predicted"] == truth[i] for i in found if found[i]["held_out"] and truth.get(i) is not None]
    assert np.mean(right) > 0.9
