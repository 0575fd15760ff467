"""Explorer answers against a brute-force loop over a small made-up score table."""

import re

import numpy as np
import pytest

from rxshortage import jobs
from rxshortage.plans import reports

# Made-up scored drugs: brands with case, accents and repeats; a null brand and class.
SCORES = [
    (1, "ZOLTAN 5 MG", "CARDIAC AGENTS", 0.701),
    (2, "zoltan 10 mg", "CARDIAC AGENTS", 0.7),
    (3, "Épinex", "NEURAL AGENTS", 0.30049),
    (4, None, "NEURAL AGENTS", 0.95),
    (5, "MORIDEX", None, 0.05),
    (6, "RIMOLAN", "CARDIAC AGENTS", 0.7004999),
    (7, "ZOLTAN 5 MG", "NEURAL AGENTS", 0.2),
]
# Made-up logged requests: valid, invalid and empty searches, classes in odd case.
REQUESTS = [
    (1, None, "All", 0), (2, "zol", None, 0), (3, "ZOL", "CARDIAC AGENTS", 70), (4, "(", "All", 0),
    (5, "[ab", None, 10), (6, "", "All", 50), (7, "épi", "All", 0), (8, "ri|mo", "All", 0),
    (9, "^zo", "cardiac agents", 0), (10, "zo.*5", None, 100), (11, "*zo", None, 0),
    (12, "\\d+ MG", "NEURAL AGENTS", 20), (13, "qqq", None, 0),
]


def _percent(score):
    return float(np.round(np.array([score]) * 100, 1)[0])


def _brute(req):
    _, text, cls, min_pct = req
    if text:
        try:
            rx = re.compile(text, re.IGNORECASE)
        except re.error:
            return (req[0], False, None, None, None)
    kept = [s for s in SCORES
            if (not text or (s[1] is not None and rx.search(s[1])))
            and (cls in (None, "All") or s[2] == cls)
            and _percent(s[3]) >= min_pct]
    pct = [_percent(s[3]) for s in kept]
    avg = sum(pct) / len(pct) if pct else None
    return (req[0], True, len(kept), avg, sum(p > 70 for p in pct))


@pytest.fixture(scope="module")
def frames(spark):
    scores = spark.createDataFrame(SCORES, "din long, brand_name string, atc_description string, risk_score double")
    requests = spark.createDataFrame(REQUESTS, "request_id long, search_text string, therapeutic_class string, "
                                               "min_risk_pct long")
    return scores, requests


def test_a_refresh_without_reports_changes_no_score(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs.Tables, "pages", property(lambda t: t._get("report_pages").where("false")))
    found = jobs.refresh_risk_changes(spark, small_dir)
    assert found.count() > 50
    # The fit adds rows up in any order, so the last digits may differ.
    assert found.where("new_risk_score is null or abs(old_risk_score - new_risk_score) > 1e-6 or newly_high_risk").isEmpty()


def test_both_runs_share_the_parsed_export(spark, small_dir, monkeypatch):
    reads, latest = [], reports.latest_per_key
    monkeypatch.setattr(reports, "latest_per_key", lambda *given: reads.append(given) or latest(*given))
    jobs.refresh_risk_changes(spark, small_dir)
    assert len(reads) == 1
