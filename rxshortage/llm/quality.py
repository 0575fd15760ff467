"""Quality of whole documents, learned from labelled ones.

A text is described by figures about its characters, words and lines; an additive model
with pairwise interactions (``additive_model``) turns them into a score.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.additive_model import AdditiveModel, fit

# Groups of ASCII characters whose shares of a text are features.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?", b".,;:'\"()-",
           b"|", b"#$%&*+<=>@\\^_`{}~[]/", b" \t\r", b"\n"]
_MEMBER = np.zeros((256, len(_GROUPS)))
for _column, _characters in enumerate(_GROUPS):
    _MEMBER[list(_characters), _column] = 1
FEATURES = len(_GROUPS) + 8


def describe(text: str | None) -> np.ndarray:
    """The features of one whole text; all zero for a null or empty one."""
    data = (text or "").encode()
    if not data:
        return np.zeros(FEATURES)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return np.concatenate([counts @ _MEMBER / len(data), [
        counts[128:].sum() / len(data), np.log1p(len(words)), (len(data) - counts[[32, 10]].sum()) / n,
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(bytes.isalpha, words)) / n,
        len(set(lines)) / len(lines), np.log1p(len(data) / len(lines))]])


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", sample: int = 20_000) -> AdditiveModel:
    """Learns from at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without a label or id are left out. Without labels of both classes
    every text gets the same score.
    """
    chosen = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    labelled = texts.join(F.broadcast(chosen), "id").select("text", "label")  # at most ``sample`` rows

    def compute(batches):
        for batch in batches:
            rows = [describe(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)],
                                             names=["features", "label"])
    rows = sorted(map(tuple, labelled.mapInArrow(compute, "features array<double>, label int").collect()))
    return fit(np.array([r[0] for r in rows]).reshape(-1, FEATURES), np.array([r[1] for r in rows]))


def _batch_scores(model: AdditiveModel, batch: pa.RecordBatch, text_column: str) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(text_column))
    return model.scores(np.array([describe(t.as_py()) for t in column]).reshape(-1, FEATURES))


def score_quality(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: id and ``score`` (0 to 1, higher for better texts).

    Null and empty texts are scored like each other. Repeated rows are scored each; other
    columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(docs[id_column], docs[text_column].alias("text"))

    def compute(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_batch_scores(model, batch, "text"))],
                                             names=[id_column, "score"])
    return rows.mapInArrow(compute, f"`{id_column}` {dict(rows.dtypes)[id_column]}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(model, batch, text_column) >= threshold))
    return docs.mapInArrow(keep, docs.schema)
