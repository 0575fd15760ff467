"""Column functions against plain Python on made-up cells, including odd ones."""

import ast
import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from rxshortage.functions import (elapsed_days, literal_field, normalize_din,
                                  parse_instant)


def _python_field(cell, key):
    if cell is None:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, dict):
        return None
    out = value.get(key)
    return out if isinstance(out, str) else None


# Made-up literal cells covering quoting, escapes, nesting and malformed text.
CELLS = [
    "{'id': 1, 'label': 'shortage', 'fr_label': 'Pénurie'}",
    "{'id': None, 'label': 'discontinuance', 'fr_label': None}",
    "{'label': \"supplier's warehouse\", 'x': True, 'y': False}",
    "{'label': 'it\\'s \"quoted\"'}",
    "{'label': 'caf\\xe9\\xa0bar'}",
    "{'label': 'back\\\\slash \\\\x41'}",
    "{'a': {'label': 'inner'}, 'label': 'outer'}",
    "{'a': [1, 2, {'label': 'no'}]}",
    "{'label': 3}",
    "{'label': 'a', 'label': 'b'}",
    "{'label': ''}",
    "{'label': \"\", 'en_reason': \"it's\"}",
    "{'label': None}",
    "{'label': 'trailing',}",
    "['shortage']",
    "[{'label': 'listed'}]",
    "{broken",
    "",
    "('a', 'b')",
    "{'en_reason': 'Other', 'en_comments': '" + "word " * 5000 + "'}",
    None,
]


def test_literal_field_matches_python(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "c string")
    got = df.select("c", literal_field("c", "label").alias("label"),
                    literal_field("c", "en_reason").alias("reason")).collect()
    for row in got:
        assert row.label == _python_field(row.c, "label"), row.c
        assert row.reason == _python_field(row.c, "en_reason"), row.c


def test_flat_cells_are_read_by_one_expression():
    import re as _re
    from rxshortage.functions.literals import _plain_dictionary
    pattern = _re.compile(_plain_dictionary("label").replace(r"\z", r"\Z"))
    assert pattern.match(CELLS[0])[1] == "'shortage'"
    assert pattern.match("{'id': None, 'label': None}")[1] == "None"
    awkward = ["{'label': 'a', 'label': 'b'}", "{'label': 'it\\'s'}", "{'label': 'a'} x", "{'x': {'label': 'a'}}", "{'label': 01}"]
    assert not any(pattern.match(c) for c in awkward)


def test_normalize_din(spark):
    cases = {"01012345": 1012345, "1012345.0": 1012345, "1012345": 1012345, " 1012345 ": 1012345,
             " 1012345 ": 1012345, "1e3": 1000, "1.5": None, "12d": None, "NaN": None,
             "inf": None, "Not Applicable": None, "N/A": None, "": None, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    for row in df.select("d", normalize_din("d").alias("n")).collect():
        assert row.n == cases[row.d], row.d


def test_parse_instant(spark):
    utc = dt.timezone.utc
    cases = {
        "2023-12-31T20:00:00-05:00": dt.datetime(2024, 1, 1, 1, 0, tzinfo=utc),
        "2024-01-01": dt.datetime(2024, 1, 1, tzinfo=utc),
        " 2024-01-01 10:00 ": dt.datetime(2024, 1, 1, 10, 0, tzinfo=utc),
        "2024-01-01T10:00:00.5Z": dt.datetime(2024, 1, 1, 10, 0, 0, 500000, tzinfo=utc),
        "2024-02-30": None, "2023-13-01T00:00:00-05:00": None, "10:00:00": None, "2021": None,
        "unknown": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for row in df.select("t", F.unix_micros(parse_instant("t")).alias("u")).collect():
        want = cases[row.t]
        assert row.u == (None if want is None else int(want.timestamp() * 1_000_000)), row.t


def test_elapsed_days_floors(spark):
    rows = [("2024-01-02T01:00:00Z", "2024-01-01T06:00:00Z", 0),
            ("2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", -1),
            ("2024-03-01T00:00:00Z", "2024-02-01T00:00:00Z", 29)]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    out = df.select(elapsed_days(parse_instant("a"), parse_instant("b")).alias("d"), "want").collect()
    assert all(r.d == r.want for r in out)


def _random_literal(rnd, depth=0):
    """A made-up Python value with awkward strings, nested up to two levels."""
    alphabet = ["a", "Z", " ", "'", '"', "\\", "é", " ", ",", "}", "{", ":", "\n", "None", "0"]
    kind = rnd.randrange(7 if depth < 2 else 5)
    if kind == 0:
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randrange(12)))
    if kind == 1:
        return rnd.choice([None, True, False])
    if kind == 2:
        return rnd.randrange(-50, 50)
    if kind == 3:
        return rnd.choice(["shortage", "discontinuance", "Shortage", ""])
    if kind == 4:
        return rnd.random()
    if kind == 5:
        return [_random_literal(rnd, depth + 1) for _ in range(rnd.randrange(3))]
    return {rnd.choice(["label", "en_reason", "x", "fr_label"]): _random_literal(rnd, depth + 1)
            for _ in range(rnd.randrange(4))}


def test_literal_field_matches_python_on_random_dicts(spark):
    import random
    rnd = random.Random(11)
    cells = []
    for _ in range(1500):
        value = {k: _random_literal(rnd) for k in rnd.sample(["id", "label", "en_reason", "fr_label"], 3)}
        cells.append(repr(value))
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select("c", literal_field("c", "label").alias("label"),
                    literal_field("c", "en_reason").alias("reason")).collect()
    bad = [r.c for r in got
           if r.label != _python_field(r.c, "label") or r.reason != _python_field(r.c, "en_reason")]
    assert not bad, bad[:3]


def _python_din(text):
    """Exact rule in integer arithmetic: digits times ten to the exponent, if whole."""
    import re as _re
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v\u00a0")
    m = _re.fullmatch(r"([+-]?)([0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]+))?", t)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    int_part, _, frac = m.group(2).partition(".")
    mantissa = int((int_part + frac) or "0")
    scale = len(frac) - int(m.group(3) or 0)
    if mantissa == 0:
        return 0
    if scale > 0:
        if scale > 400 or mantissa % (10 ** scale):
            return None
        value = mantissa // (10 ** scale)
    else:
        if -scale > 40:
            return None
        value = mantissa * 10 ** (-scale)
    value *= sign
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def test_normalize_din_is_short_enough_to_be_compiled(spark, capsys):
    spark.range(1).select(normalize_din(F.col("id").cast("string"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_normalize_din_matches_python_on_random_texts(spark):
    import random
    rnd = random.Random(5)
    parts = ["0", "1", "9", "12", "0100", ".", ".0", ".5", "e3", "E-2", "e+1", "+", "-", " ", " ",
             "d", "NaN", "inf", "1012345", "00", "9223372036854775807", "9223372036854775808"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    bad = [(r.d, r.n) for r in df.select("d", normalize_din("d").alias("n")).collect()
           if r.n != _python_din(r.d)]
    assert not bad, bad[:5]


def _python_instant_micros(text):
    """The stated rule with Python's datetime: date, optional time and offset, UTC."""
    import re as _re
    if text is None:
        return None
    t = text.strip(" ")
    m = _re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                      r"(Z|[+-]\d{2}:\d{2})?)?", t)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, off = m.groups()
    try:
        tz = dt.timezone.utc
        if off and off != "Z":
            hours, minutes = int(off[1:3]), int(off[4:6])
            delta = dt.timedelta(hours=hours, minutes=minutes)
            tz = dt.timezone(delta if off[0] == "+" else -delta)
        value = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0),
                            int((frac or "0")[:6].ljust(6, "0")), tzinfo=tz)
    except ValueError:
        return None
    return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_parse_instant_matches_python_on_random_texts(spark):
    import random
    rnd = random.Random(9)
    dates = ["2024-01-01", "2024-02-29", "2023-02-29", "2024-02-30", "2023-13-01", "2023-00-10",
             "2021-04-31", "1999-12-31", "2024-1-01"]
    times = ["", "T10:00", " 10:00", "T23:59:59", "T24:00:00", "T12:60:00", "T12:00:60", "T00:00:00.5",
             "T00:00:00.123456789", "T10", "T1:00"]
    offsets = ["", "Z", "+05:30", "-04:00", "+14:00", "-00:00", "+5:00", "z"]
    texts = [rnd.choice(dates) + rnd.choice(times) + rnd.choice(offsets) for _ in range(2000)]
    texts += [" " + x + " " for x in texts[:50]] + ["2021", "10:00:00", "unknown", ""]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = df.select("t", F.unix_micros(parse_instant("t")).alias("u")).collect()
    bad = [(r.t, r.u, _python_instant_micros(r.t)) for r in got if r.u != _python_instant_micros(r.t)]
    assert not bad, bad[:5]
