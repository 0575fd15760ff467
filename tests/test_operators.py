"""Operators against brute force on made-up rows, including a very frequent key."""

import functools
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxshortage.operators.impute import fill_exact_median
from rxshortage.operators.latest import latest_per_key
from rxshortage.operators.ranking import global_rank, previous_in_group
from rxshortage.operators.search import match_brands, scan_brands
from rxshortage.sources.csv_files import read_csv, write_csv


def test_global_rank_is_a_dense_total_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, s double").repartition(13)
    ranked = global_rank(df, [F.desc("s"), F.asc("k")]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.k, r.rank) for r in ranked] == [(k, i + 1) for i, (k, _) in enumerate(want)]


def test_previous_in_group_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One group holds a third of the rows; equal order values are broken by id.
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 50), rnd.randint(0, 40), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, t long, id long").repartition(9)
    got = {r.id: r.previous_id for r in
           previous_in_group(df, ["g"], ["t", "id"], ["id"]).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    want = {r.id: r.p for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_latest_per_key_prefers_newest_and_collapses_copies(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (1, 3, "b"), (2, None, "c"), (2, 1, "d"), (3, None, "e")]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    got = {r.k: r.x for r in latest_per_key(df, "k", F.col("v"), ["x"]).collect()}
    assert got == {1: "a", 2: "d", 3: "e"}


def test_exact_median_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "k long, v double")
    got = {r.k: r.v for r in fill_exact_median(df, ["v"]).collect()}
    assert got[5] == 2.5
    empty = spark.createDataFrame([(1, None)], "k long, v double")
    assert fill_exact_median(empty, ["v"]).first().v is None


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with quotes, line breaks, blanks, a long cell, null and empty text.
    rows = [(1, 'a "q", b', None, True, 0.1 + 0.2), (2, "", " lead ", None, 1e-300),
            (3, "line\nbreak\r\nx", "it's", False, None), (4, "x" * 20000, "\\", True, 123456789.123456789)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c boolean, d double")
    write_csv(df, str(tmp_path / "out"), sort_by=["id"])
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    swapped = spark.createDataFrame(rows, "id long, a string, b string, c boolean, d double") \
        .select("d", "c", "b", "a", "id")
    write_csv(swapped, str(tmp_path / "swapped"))
    assert sorted(read_csv(spark, str(tmp_path / "swapped"), df.schema).collect()) == sorted(df.collect())


# Made-up brand names and searches, a few of them invalid patterns.
BRANDS = [f"BRAND{i} {'ZO' if i % 3 else 'mo'}{i % 7}" for i in range(300)] + [
    None, "", "Q", "İSTANKA", "\u212AELVIN 5", "\u017Ftraße", "Épinex mg", "a|b (c) [d]", "x\nyz"]
SEARCHES = ["zo1", "^BRAND1", "mo[0-3]$", "(", "[ab", "5 ", "d2", "*x", "", "q", "a.c", "ista", "istan", "KEL", "ST", "strasse",
            "épi", "É", r"\d+ zo", "zo|mo1", "zo|[ab]x", "(?:ra)+nd2", "(br|an)9?", "z?o5", "(?x) z o 5", "(?-i:ZO)3", "zo(?!1)",
            "(?<=nd)7", "b{0,1}rand5", r"\|b", r"\(c\)", "x.yz", "(?s)x.yz", "nd1|", "(zo)(?(1)4|5)", "brand29[0-9] zo"]


@pytest.mark.parametrize("search", [match_brands, functools.partial(scan_brands, brand_buckets=7, pattern_buckets=3)],
                         ids=["index", "every pair"])
def test_brand_search_finds_what_re_finds(spark, search):
    got = search(spark.createDataFrame([(t,) for t in SEARCHES * 2], "pattern string"),
                 spark.createDataFrame([(b,) for b in BRANDS * 2], "brand string")).collect()
    want = set()
    for t in SEARCHES:
        try:
            rx = re.compile(t, re.IGNORECASE) if t else None
        except re.error:
            continue
        want |= {(t, b) for b in BRANDS if rx is not None and b is not None and rx.search(b)}
    assert sorted((r.pattern, r.brand) for r in got) == sorted(want)


def test_searches_with_plain_text_skip_other_brands(spark, monkeypatch):
    """Only patterns that may match without any plain text meet every brand."""
    scanned = []
    monkeypatch.setattr("rxshortage.operators.search.scan_brands",
                        lambda patterns, brands: scanned.extend(patterns.collect()) or scan_brands(patterns, brands))
    match_brands(spark.createDataFrame([(t,) for t in ["^ZO", "ri|mo", "a.c", "vex.*20", "[ab]{3}", "("]], "pattern string"),
                 spark.createDataFrame([("ZOVEX 20",)], "brand string"))
    assert {r.pattern for r in scanned} == {"a.c", "[ab]{3}", "("}
