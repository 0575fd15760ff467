"""The mix of sources against targets worked out one source at a time."""

import re
from collections import defaultdict

import pytest

from rxshortage.llm import mixing


def _targets(sizes):
    """Shares 150% of all words by weights 3, 1, 2 in turn, capped at twice a source's words."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_sources_meet_their_targets(spark, small_dir, odd_documents, table):
    docs = odd_documents if table == "odd" else spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in docs.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in rows.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, r in rows.items():
        sizes[r["source"]] += size[i]
    target = _targets(sizes)
    mix = mixing.mix_sources(docs)
    found = mix.documents.collect()
    assert {r["doc_id"]: r["size"] for r in found} == size and len(found) == len(rows)
    for r in found:
        source = rows[r["doc_id"]]["source"]
        taken[source] += r["taken"]
        assert r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(target[source])
    for source, words in target.items():
        assert abs(taken[source] - words) <= max(5, 0.01 * words)
    assert sorted(mixing.mix_sources(docs.repartition(5)).documents.collect()) == sorted(found)
    mixed = mixing.apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in mixed.collect())
    assert words == sum(r["taken"] for r in found)


def test_small_sources_meet_their_targets_beside_a_large_one(spark, monkeypatch):
    """Sources much smaller than a block of the main schedule; words are made up for the test."""
    monkeypatch.setattr(mixing, "_SLOTS", 64)
    lengths = {"large": [500] * 400, "middle": [100] * 100, "tiny": [30] * 10}
    rows = [(f"{source} {i}", "word " * n, source) for source, sizes in lengths.items() for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    mix = mixing.mix_sources(docs)
    taken = defaultdict(int)
    for r in mix.documents.collect():
        taken[r["doc_id"].split()[0]] += r["taken"]
    for source, words in _targets({s: sum(n) for s, n in lengths.items()}).items():
        assert abs(taken[source] - words) <= max(5, 0.01 * words)


def test_empty_table(no_documents):
    mix = mixing.mix_sources(no_documents)
    assert mix.documents.count() == 0 and mixing.apply_mix(no_documents, mix).count() == 0
