"""Case-insensitive regular-expression search of brand names, as the explorer does it.

Searches are Python regular expressions (the explorer's own dialect), matched with
``re.search`` and ``re.IGNORECASE``; a pattern that does not compile is invalid.

Many patterns are matched through an index. Most of them cannot match a brand that lacks
some piece of plain text: ``^ZO.*5`` needs "zo", ``ri|mo`` needs "ri" or "mo". Brands are
indexed by their pieces of two and three letters, each pattern looks up its rarest ones, and
only the brands found there are tested.

Patterns without such a piece (``a.c``, ``[aeiou]x``) must meet every brand. That runs as a
grid: brands are hashed into brand buckets and patterns into pattern buckets; each
grid cell receives its share of both through one cogroup, so every (pattern, brand)
pair is tested exactly once, on one task, and only matching pairs leave the task.
"""

from __future__ import annotations

import functools
import re
import string
import sys
from collections.abc import Iterable
from re import _constants as ops, _parser as parser  # the parser behind re.compile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Task code of this module travels with the job, so workers need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compiles(text: str) -> bool:
    try:
        re.compile(text, re.IGNORECASE)
        return True
    except (re.error, RecursionError, OverflowError, ValueError):
        return False


@F.pandas_udf(BooleanType())
def pattern_is_valid(texts: pd.Series) -> pd.Series:
    """Whether each search text compiles as a regular expression."""
    return texts.map(lambda t: None if t is None else _compiles(t)).astype("boolean")


def _match_cell(patterns: pd.DataFrame, brands: pd.DataFrame) -> pd.DataFrame:
    rows_p, rows_b = [], []
    names = brands["brand"].tolist()
    for text in patterns["pattern"].tolist():
        try:
            rx = re.compile(text, re.IGNORECASE)
        except (re.error, RecursionError, OverflowError, ValueError):
            continue
        for name in names:
            if rx.search(name) is not None:
                rows_p.append(text)
                rows_b.append(name)
    return pd.DataFrame({"pattern": pd.Series(rows_p, dtype="string"),
                         "brand": pd.Series(rows_b, dtype="string")})


@functools.cache
def _case_partners() -> dict[int, str]:
    """Plain lower-case letter of every character that such a letter matches in any case.

    Besides A-Z these are a few others, such as the Kelvin sign for "k".
    """
    others = "".join(map(chr, range(128, sys.maxunicode + 1)))
    found = list(string.ascii_uppercase) + re.findall("[a-z]", others, re.IGNORECASE)
    return {ord(c): next(a for a in string.ascii_lowercase if re.match(a, c, re.IGNORECASE)) for c in found}


def _in_a_row(items: Iterable[tuple]) -> Iterable[tuple]:
    """The parts of a parsed pattern with those of plain groups in their place."""
    for op, value in items:
        if op in (ops.SUBPATTERN, ops.ATOMIC_GROUP):
            yield from _in_a_row(value[-1] if op is ops.SUBPATTERN else value)
        elif op is not ops.AT:  # an anchor takes up no text
            yield op, value


def _needed(items: Iterable[tuple], partners: dict[int, str]) -> list[str] | None:
    """Plain texts of which every match contains at least one, the longest that can be had."""
    options, text = [], ""
    for op, value in [*_in_a_row(items), (None, None)]:
        letter = chr(value).translate(partners) if op is ops.LITERAL else ""
        if letter and letter.isascii():
            text += letter
            continue
        if text:
            options.append([text])
            text = ""
        if op is ops.BRANCH:
            branches = [_needed(branch, partners) for branch in value[1]]
            if all(branches):
                options.append([t for branch in branches for t in branch])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
            options.append(_needed(value[2], partners) or [""])
    return max(options, key=lambda texts: min(map(len, texts)), default=None)


def needed_pieces(pattern: str, partners: dict[int, str]) -> list[list[str]] | None:
    """Index pieces of each plain text of which a match of ``pattern`` must contain one.

    Null if the pattern is invalid, or can match without a plain text of two letters.
    """
    if not _compiles(pattern):
        return None
    texts = _needed(parser.parse(pattern, re.IGNORECASE), partners)
    if not texts or min(map(len, texts)) < 2:
        return None
    return [[t[i:i + 3] for i in range(max(1, len(t) - 2))] for t in texts]


def _index(brands: DataFrame, partners: dict[int, str]) -> DataFrame:
    """Every distinct piece of two and three letters of each brand."""
    plain = F.translate("brand", "".join(map(chr, partners)), "".join(partners.values()))
    places = F.sequence(F.lit(1), F.length("_plain"))
    pieces = F.flatten(F.transform(places, lambda i: F.array(*[F.substring(F.col("_plain"), i, F.lit(n)) for n in (2, 3)])))
    return (brands.where(F.length("brand") > 1).withColumn("_plain", plain)
            .select("brand", F.explode(F.array_distinct(pieces)).alias("piece")).where(F.length("piece") > 1))


@F.pandas_udf(BooleanType())
def _matches(patterns: pd.Series, brands: pd.Series) -> pd.Series:
    compiled = {text: re.compile(text, re.IGNORECASE) for text in patterns.unique()}
    return pd.Series([compiled[p].search(b) is not None for p, b in zip(patterns, brands)], dtype=bool)


def match_brands(patterns: DataFrame, brands: DataFrame) -> DataFrame:
    """(pattern, brand) for every distinct valid pattern and non-null brand that matches.

    ``patterns`` has a ``pattern`` column, ``brands`` a ``brand`` column; both are
    reduced to distinct values first. Patterns that need some plain text are tested only
    against brands that contain its rarest piece, all others against every brand.
    """
    partners = _case_partners()

    @F.pandas_udf("array<array<string>>")
    def needed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: needed_pieces(t, partners))
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull() & (F.col("pattern") != "")).distinct()
    pats = pats.withColumn("needed", needed("pattern"))
    names = brands.select("brand").where(F.col("brand").isNotNull()).distinct()
    index = _index(names, partners)
    asked = (pats.select("pattern", F.posexplode("needed").alias("option", "pieces"))
             .select("pattern", "option", F.explode("pieces").alias("piece")))
    held = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = asked.join(held, "piece", "left").groupBy("pattern", "option").agg(
        F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    found = rarest.join(index, "piece").select("pattern", "brand").where(_matches("pattern", "brand")).distinct()
    return found.unionByName(scan_brands(pats.where(F.col("needed").isNull()), names))


def scan_brands(patterns: DataFrame, brands: DataFrame, cell_side: int = 2000,
                brand_buckets: int | None = None, pattern_buckets: int | None = None) -> DataFrame:
    """The same result as ``match_brands``, with every pattern tested against every brand.

    This suits a few patterns. Unless given, the grid has about
    ``count / cell_side`` buckets per side, so a cell tests at most about
    ``cell_side`` squared pairs whatever the input size; each pattern is copied to
    every brand bucket and each brand to every pattern bucket.
    """
    pats = patterns.select("pattern").where(F.col("pattern").isNotNull()
                                            & (F.col("pattern") != "")).distinct()
    names = brands.select("brand").where(F.col("brand").isNotNull()).distinct()
    if brand_buckets is None:
        brand_buckets = max(1, -(-names.count() // cell_side))
    if pattern_buckets is None:
        pattern_buckets = max(1, -(-pats.count() // cell_side))
    pats = pats.withColumn("_pb", F.pmod(F.xxhash64("pattern"), F.lit(pattern_buckets)))
    names = names.withColumn("_bb", F.pmod(F.xxhash64("brand"), F.lit(brand_buckets)))
    pats = pats.withColumn("_bb", F.explode(F.sequence(F.lit(0), F.lit(brand_buckets - 1))))
    names = names.withColumn("_pb", F.explode(F.sequence(F.lit(0), F.lit(pattern_buckets - 1))))
    cells_p = pats.select(F.col("_pb").cast("long").alias("_pb"), F.col("_bb").cast("long").alias("_bb"), "pattern")
    cells_b = names.select(F.col("_pb").cast("long").alias("_pb"), F.col("_bb").cast("long").alias("_bb"), "brand")
    grouped = cells_p.groupBy("_pb", "_bb").cogroup(cells_b.groupBy("_pb", "_bb"))
    return grouped.applyInPandas(_match_cell, "pattern string, brand string")
