"""Exact duplicates of whole documents, found through recipes of shared chunks.

Every text is cut into chunks at places its own content decides, so documents that share
passages share chunks. Each distinct chunk travels once and is compared in full before
its digest serves as identifier; documents are then compared by their ordered identifier
lists alone, however long their texts are. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize

# A chunk ends at the first line or sentence end after 2,000 characters, and after 8,000 at the latest.
_CHUNK = r"(?s).{2000}.{0,5999}?[\n.!?]|.{1,8000}"


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; a null text counts as empty. The largest id
    of equal texts stays. Rows that repeat an id each count and share its decision. Other
    columns of ``docs`` are ignored, whatever their names; an empty table gives an empty
    result.
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(_CHUNK), F.lit(0))
    # Each distinct chunk once, in full: two chunks behind one digest are told apart here.
    distinct = rows.select(F.explode(chunks).alias("chunk")).select(digest(F.col("chunk")).alias("digest"), "chunk").distinct()
    unsafe = materialize(distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"),
                         "chunks")
    recipes = materialize(
        rows.select("id", F.transform(chunks, digest).alias("recipe"), F.sha2("text", 256).alias("text_sha256")),
        "recipes")
    if unsafe.isEmpty():
        named = recipes.withColumn("recipe", F.array_join("recipe", " "))
    else:  # a chunk that shares its digest is its own identifier
        affected = recipes.select("id", F.explode("recipe").alias("digest")).join(unsafe, "digest", "left_semi")
        exact = rows.join(affected.select("id").distinct(), "id", "left_semi").select("id", "text").distinct()
        named = recipes.join(exact.withColumnRenamed("text", "full"), "id", "left").select(
            "id", F.concat_ws(" ", F.array_join("recipe", " "), "full").alias("recipe"), "text_sha256")
    groups = materialize(
        named.groupBy("recipe").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copies")
    return named.join(groups, "recipe", "left").select(
        F.col("id").alias(id_column), F.coalesce("last", "id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("last", "id") == F.col("id")).alias("kept"), "text_sha256")
