"""From raw documents to training tokens: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the folder of input tables; all but the last return documents with
their original columns. ``run`` applies them, storing every stage's result below the
shared checkpoint folder, so that a lost executor never sends a stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshortage.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from rxshortage.llm.jobs import vocabulary
from rxshortage.llm.tables import materialize, read

# Columns that stages add to their rows while they work.
_ROW, _ORDER = "_row_number", "_row_hash"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text the quality model, learned from ``labels``, accepts."""
    model = quality.fit_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return quality.keep_good(docs, model)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for every row, as ids may be missing or repeat.

    Numbers differ between runs. ``_ORDER``, a hash of the whole row, does not: rows that
    share it are alike, so that it does not matter which of them is taken.
    """
    return materialize(docs.withColumns({_ORDER: F.xxhash64(*docs.columns), _ROW: F.monotonically_increasing_id()}), "rows")


def _one_of_each(rows: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """The row of every group (``_ROW``, ``group``) with the largest ``first``; null is the least."""
    ranked = rows.select(_ROW, F.struct(first.alias("first"), _ORDER, _ROW).alias("rank")).join(groups, _ROW)
    kept = ranked.groupBy("group").agg(F.max("rank").alias("rank")).select(F.col("rank")[_ROW].alias(_ROW))
    return rows.join(kept, _ROW, "left_semi").drop(_ROW, _ORDER)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of every group of identical texts, that with the largest id."""
    rows = _numbered(docs)
    groups = exact_dedup.exact_duplicates(rows, id_column=_ROW).select(_ROW, F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of every group of near-duplicates, that with the smallest id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, id_column=_ROW).select(_ROW, F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.bitwise_not("doc_id"))  # turns the order round


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Rows as often as the mix of sources takes them, up to two times each."""
    rows = _numbered(docs)
    mix = mixing.mix_sources(rows, id_column=_ROW, order_column=_ORDER)
    return mixing.apply_mix(rows, mix, id_column=_ROW).drop(_ROW, _ORDER)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return byte_bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies every stage to the ``documents`` table under ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
