"""Drug Identification Numbers as whole-number join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer digits, fraction digits and exponent of such a number.
_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# The usual spellings, which need no further look: digits, and digits read as a float.
_PLAIN_DIGITS = r"\A[0-9]{1,18}\z"
_POINT_ZERO = r"\A[0-9]{1,18}\.0\z"
# White space at either end, the non-breaking space included.
_EDGE_BLANKS = r"^[\s ]+|[\s ]+$"


def normalize_din(text: Column | str) -> Column:
    """The whole number a DIN text spells, or null.

    '01012345', '1012345.0', '1012345' and ' 1012345 ' all give 1012345. Fractions,
    words, 'NaN', 'inf', the empty string and numbers beyond a signed 64-bit integer
    give null. Whether the number is whole is decided exactly from its digits and
    exponent (so '12E-29' is not 0); the value itself goes through
    ``decimal(38, 9)`` rather than ``double`` so that large keys keep every digit.

    The rules for unusual spellings stand in a lambda, which keeps them out of the code
    generated for the usual one: together they are longer than the JVM compiles, and
    every row would be interpreted.
    """
    col = F.col(text) if isinstance(text, str) else text
    return (F.when(col.rlike(_PLAIN_DIGITS), col.try_cast("bigint"))
            .when(col.rlike(_POINT_ZERO), F.substring_index(col, ".", 1).try_cast("bigint"))
            .when(col.isNotNull(), F.transform(F.array(col), _spelled_number)[0]))


def _spelled_number(col: Column) -> Column:
    """The whole number that any spelling stands for, or null."""
    t = F.regexp_replace(col, _EDGE_BLANKS, "")

    def part(i: int) -> Column:
        return F.regexp_extract(t, _PARTS, i)

    int_digits = part(1)
    fraction = F.regexp_replace(part(2), "0+$", "")
    exponent = F.when(part(3) == "", F.lit(0)).otherwise(part(3).try_cast("int"))
    trailing_zeros = F.length(int_digits) - F.length(F.regexp_replace(int_digits, "0+$", ""))
    int_is_zero = F.regexp_replace(int_digits, "0", "") == ""
    zero = int_is_zero & (fraction == "")
    whole = zero | (F.when(exponent >= 0, F.length(fraction) <= exponent)
                    .otherwise((fraction == "") & (trailing_zeros >= -exponent)))
    value = F.when(zero, F.lit(0)).otherwise(t.try_cast("decimal(38,9)").try_cast("bigint"))
    return F.when(t.rlike(_DECIMAL_TEXT) & whole, value).cast("bigint")
