"""Corpus jobs: ``job(spark, base_dir)`` reads ``documents``, ``labels``, ``pages`` or
``embeddings`` under ``base_dir`` and returns one result row per input row.

Each job runs its operator over the whole table and adds digests of long results, so that
runs can be compared without storing texts. Tokenizer jobs read their vocabulary from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage.llm import (byte_bpe, collocations, exact_dedup, html_text, merkle, mixing, pivot_search, quality, repeated_passages,
                            simhash, token_counts, toxicity, word_windows)
from rxshortage.llm.tables import read, spread


def vocabulary() -> bytes:
    """The byte-level BPE definition in the tokenizer folder."""
    return byte_bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def encode_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes every document, decodes the tokens, and returns both as SHA-256 digests."""
    definition = vocabulary()
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(spread(docs, "doc_id"), definition)
    decoded = byte_bpe.decode_documents(encoded, definition)
    return decoded.select("doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; one third of the labels is held out for evaluation."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = _fold("doc_id", 3) == 1
    model = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document; one quarter of the labels is held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read(spark, base_dir, "documents")).documents


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector id."""
    vectors = read(spark, base_dir, "embeddings")
    return pivot_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    found = repeated_passages.remove_repeats(read(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, base_dir, "pages"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts.count_tokens(read(spark, base_dir, "documents"), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proves every document against the root digest of the table.

    Half of the documents are checked as a copy that lost its line breaks, so that the
    result also shows which changes the manifest detects.
    """
    docs = read(spark, base_dir, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    copied = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
    received = F.when(copied, F.translate(docs["text"], "\n", "")).otherwise(docs["text"])
    leaves = docs.select("doc_id", "source", merkle.record_digest(*fields).alias("leaf"),
                         merkle.record_digest(*fields[:-1], received).alias("received"))
    proved = merkle.prove_rows(leaves)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proved.withColumn("folded_root", merkle.fold(F.col("received"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(read(spark, base_dir, "documents"))


def windows_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once 13-word sequences of earlier documents are removed."""
    found = word_windows.remove_repeats(read(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
