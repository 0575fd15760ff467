"""Collocations against counting every phrase in one process."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxshortage.llm import collocations, jobs


def brute_force(rows: list[tuple], longest: int, min_count: int, top: int) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count, total, out = {}, Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = count.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("chunk_bytes", [16_000_000, 2_000])
def test_collocations(spark, small_dir, odd_documents, chunk_bytes):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").unionByName(
        odd_documents.select("lang", "text")).unionByName(
        spark.createDataFrame([("en", "New York\tCity, new york city. NEW YORK\vnew york   É" * 9), ("", "a b a b a b a b")],
                              "lang string, text string"))
    found = collocations.find_collocations(docs, longest=4, min_count=5, top=300, chunk_bytes=chunk_bytes).collect()
    assert {tuple(r) for r in found} == brute_force([tuple(r) for r in docs.collect()], 4, 5, 300)
    assert any(r["phrase"] == "new york city" for r in found)


def test_the_job_reports_frequent_phrases(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text")
    expected = brute_force([tuple(r) for r in docs.collect()], 5, 100, 2_000)
    assert {tuple(r) for r in jobs.phrase_collocations(spark, odd_dir).collect()} == expected


def test_no_documents(no_documents):
    assert collocations.find_collocations(no_documents).isEmpty()


def test_scores_of_large_counts_are_exact(spark):
    """Counts whose product passes 64 bits."""
    big = 10 ** 12
    cuts = collocations._divide(spark.createDataFrame(
        [("en", "a", 3 * big), ("en", "b", 2 * big), ("en", "a b", big)], "lang string, phrase string, f long"))
    assert [(r["a"], r["l"], r["r"]) for r in cuts.collect()] == [(big, 3 * big, 2 * big)]
    one = spark.range(1).select(*[F.lit(v).cast("bigint").alias(c) for c, v in (("a", big), ("n", 7 * big), ("l", 3 * big), ("r", 2 * big))])
    assert one.select(collocations.score()).first()[0] == 1000 * big * 7 * big // (6 * big * big)
