"""Merkle proofs against a tree built node by node."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rxshortage.llm import jobs, merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for every leaf the siblings before and after it on each level."""
    steps, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for own, at in zip(steps, above):
            start = at // 3 * 3
            own.append(("".join(level[start:at]), "".join(level[at + 1:start + 3])))
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        above = [at // 3 for at in above]
    return level[0], steps


def manifest(rows: list[tuple]) -> dict[str, tuple]:
    """Root, subroot and proof of (group, id, leaf) rows by leaf."""
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1], r[2])) for g in groups}
    trees = {g: paths([leaf for *_, leaf in members[g]]) for g in groups}
    root, crown = paths([trees[g][0] for g in groups])
    return {leaf: (trees[g][0], root, own + above)
            for g, above in zip(groups, crown) for (*_, leaf), own in zip(members[g], trees[g][1])}


def result(df) -> dict[str, tuple]:
    return {r["leaf"]: (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in df.collect()}


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 1, "é": 2, "z": 3}, {None: 4, "": 28, "a": 90, "b": 1, "c": 82}],
                         ids=["one row", "small groups", "uneven groups"])
def test_proofs(spark, sizes):
    rows = [(g, i * 7 % 101, record(g, i)) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(3)
    found = merkle.prove_rows(leaves, levels=2, stretch=20)
    assert result(found) == manifest(rows)
    assert found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_proofs_of_odd_rows(spark, odd_documents, no_documents):
    """Repeated rows, null ids and other columns; every row gets a proof that holds."""
    twice = odd_documents.unionByName(odd_documents).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    leaves = twice.select("*", merkle.record_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    proved = merkle.prove_rows(leaves)
    assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
    assert proved.count() == 22 and proved.select("root").distinct().count() == 1
    assert proved.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert merkle.prove_rows(leaves.where(F.lit(False))).isEmpty()


def test_the_job_detects_lost_line_breaks(spark, odd_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    leaf = lambda r, text: record(r["doc_id"], r["source"], r["lang"], r["n_chars"], text)
    expected = manifest([(r["source"], r["doc_id"], leaf(r, r["text"])) for r in docs.values()])
    found = jobs.manifest_proofs(spark, odd_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        r = docs[row["doc_id"]]
        subroot, root, proof = expected[row["leaf"]]
        assert row["leaf"] == leaf(r, r["text"]) and (row["subroot"], row["root"]) == (subroot, root)
        assert row["proof_sha256"] == digest("".join(a + b for a, b in proof))
        copy = zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0
        changed = copy and "\n" in (r["text"] or "")
        node = leaf(r, r["text"].replace("\n", "") if changed else r["text"])
        for before, after in proof:
            node = digest(before + node + after)
        assert row["folded_root"] == node and row["verified"] == (not changed)
