"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"
# Made-up texts without common words, so that none is a near copy of another.
FIRST, SECOND, THIRD, FOURTH = (" ".join(f"{name}{i * i}" for i in range(60)) for name in ("oak", "river", "stone", "cloud"))


def _run(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], SCHEMA)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in found.collect())


def test_copies_leave_one_row_of_each_group(spark):
    rows = [(1, FIRST), (1, FIRST), (2, FIRST), (2, SECOND), (3, SECOND), (None, SECOND), (None, THIRD), (None, THIRD),
            (None, FOURTH)]
    exact = _run(spark, corpus_pipeline.drop_exact_copies, rows)
    assert exact == Counter([(2, FIRST), (3, SECOND), (None, THIRD), (None, FOURTH)])
    near = _run(spark, corpus_pipeline.drop_near_copies, rows)
    assert near == Counter([(1, FIRST), (2, SECOND), (None, THIRD), (None, FOURTH)])


def test_mix_takes_rows_without_id_and_with_repeated_ids(spark):
    """One source is wanted one and a half times: every row once, and half of the words again."""
    rows = [(None, FIRST), (None, SECOND), (7, THIRD), (7, FOURTH)]
    mixed = _run(spark, corpus_pipeline.mix_to_weights, rows)
    assert set(rows) <= set(mixed)
    assert abs(sum(len(t.split()) * n for (_, t), n in mixed.items()) - 360) <= 5
    assert mixed == _run(spark, corpus_pipeline.mix_to_weights, rows[::-1])
