"""Column expressions built from Spark's own functions, so they stay in the JVM."""

from rxshortage.functions.din import normalize_din
from rxshortage.functions.instants import elapsed_days, parse_instant
from rxshortage.functions.literals import literal_field

__all__ = ["normalize_din", "literal_field", "parse_instant", "elapsed_days",
           ]
