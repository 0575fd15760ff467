"""ISO date and time texts as UTC instants, and elapsed whole days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then optionally 'T' or a space, hh:mm, optional :ss and fraction, optional
# offset ('Z' or +hh:mm / -hh:mm).
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?$"
# Date and hh:mm not followed by seconds.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?!:)"
_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column | str) -> Column:
    """Read a date or date-time text as a UTC timestamp; anything else is null.

    Accepted, after trimming blanks: 'YYYY-MM-DD' (midnight UTC) or that date, 'T' or
    a space, 'hh:mm' or 'hh:mm:ss' with an optional fraction and an optional 'Z' or
    '+hh:mm' offset (no offset means UTC). Impossible dates such as '2024-02-30',
    bare years, times without a date and words give null. One regular expression
    checks the form; the text then gets explicit seconds and offset so that Spark's
    own cast reads it, independent of the session time zone.
    """
    col = F.col(text) if isinstance(text, str) else text
    t = F.trim(col)
    n = F.length(t)
    with_seconds = (F.when(F.substring(t, 17, 1) == ":", t)
                    .otherwise(F.regexp_replace(t, _NO_SECONDS, "$1T$2:00")))
    has_offset = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-")
    canonical = (F.when(n == 10, F.concat(t, F.lit("T00:00:00Z")))
                 .when(has_offset, with_seconds)
                 .otherwise(F.concat(with_seconds, F.lit("Z"))))
    return F.when(t.rlike(_ISO_INSTANT), canonical.try_cast("timestamp"))


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (19 hours is 0, -1 hour is -1)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    diff = F.unix_micros(a) - F.unix_micros(b)
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("bigint")
