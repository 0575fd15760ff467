"""Explorer jobs on a real score table, checked against plain Python over its rows."""

import re

import numpy as np
import pytest

from rxshortage import jobs
from rxshortage.sources.tables import Tables


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    scores = jobs.risk_scores(spark, small_dir)
    rows = [r.asDict() for r in scores.collect()]
    for r in rows:
        r["pct"] = float(np.round(np.array([r["risk_score"]]) * 100, 1)[0])
    return scores, rows


def _matches(text, brand):
    return brand is not None and re.search(text, brand, re.IGNORECASE) is not None


def test_scores_are_ranked_by_risk_then_din(scored):
    _, rows = scored
    order = sorted(rows, key=lambda r: (-r["risk_score"], r["din"]))
    assert [r["din"] for r in order] == [r["din"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
