"""Fields of Python-literal dictionary cells, extracted inside the JVM.

Report cells such as ``{'id': 1, 'label': 'shortage', 'fr_label': None}`` are the
printed form of Python dictionaries, not JSON. The cell is split into tokens (quoted
strings, words, everything else), each token is rewritten to its JSON spelling,
a trailing comma before a closing bracket is dropped, and the result is parsed as a
variant. A field is returned only when the cell is a
dictionary and the field holds a string, so malformed text, lists, missing keys and
``None`` all give null, as do escapes JSON cannot express.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a single- or double-quoted string with backslash escapes, a whole-number
# dictionary key with its colon, a word, a run
# of other characters, or a stray quote. Possessive quantifiers keep long cells from
# exhausting the regex stack.
_TOKEN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|\d++\s*+:|\w++|[^'"\w]++|['"]"""

# An escape preceded by an even run of backslashes, so ``\\x41`` stays literal.
_UNESCAPED = r"(?<!\\)((?:\\\\)*)"


# One entry of a plain dictionary: a single-quoted key, then text without escapes, a whole
# number or a constant.
_PLAIN_KEY = r"'[^'\\\x00-\x1f]*+'"
_PLAIN_VALUE = r"""(?:'[^'\\\x00-\x1f]*+'|"[^"\\\x00-\x1f]*+"|None|True|False|0|[1-9][0-9]{0,17}+)"""


def _json_string(inner: Column, quote: str) -> Column:
    """JSON text of a Python string body written between ``quote`` characters."""
    body = F.regexp_replace(inner, _UNESCAPED + r"\\'", "$1'")
    if quote == "'":
        body = F.regexp_replace(body, _UNESCAPED + '"', r'$1\\"')
    body = F.regexp_replace(body, _UNESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    return F.concat(F.lit('"'), body, F.lit('"'))


def _json_token(tok: Column) -> Column:
    n = F.length(tok)
    inner = F.substring(tok, F.lit(2), n - 2)
    quoted = (n >= 2) & (F.substring(tok, -1, 1) == F.substring(tok, 1, 1))
    plain = ~inner.contains("\\") & ~inner.contains('"')
    return (F.when(tok.startswith("'") & quoted & plain, F.concat(F.lit('"'), inner, F.lit('"')))
            .when(tok.startswith("'") & quoted, _json_string(inner, "'"))
            .when(tok.startswith('"') & quoted & ~inner.contains("\\"), tok)
            .when(tok.startswith('"') & quoted, _json_string(inner, '"'))
            .when(tok.endswith(":") & tok.rlike(r"^\d"), F.concat(F.lit('"'), F.rtrim(F.substring(tok, F.lit(1), n - 1)), F.lit('":')))
            .when(tok == "None", F.lit("null"))
            .when(tok == "True", F.lit("true"))
            .when(tok == "False", F.lit("false"))
            .when(tok.contains("}") | tok.contains("]"),
                  F.regexp_replace(tok, r",(\s*[}\]])", "$1"))
            .otherwise(tok))


def literal_as_json(cell: Column | str) -> Column:
    """JSON spelling of a Python literal cell (text that may not parse)."""
    col = F.col(cell) if isinstance(cell, str) else cell
    tokens = F.regexp_extract_all(col, F.lit(_TOKEN), 0)
    return F.array_join(F.transform(tokens, _json_token), "")


def _plain_dictionary(key: str) -> str:
    """Matches a whole flat dictionary that holds ``key`` once; group 1 is its value as written."""
    name = "'" + re.escape(key) + "'"
    other = f"(?!{name}){_PLAIN_KEY}: {_PLAIN_VALUE}"
    return rf"\A\{{(?:{other}, )*+{name}: ({_PLAIN_VALUE})(?:, {other})*+\}}\z"


def literal_field(cell: Column | str, key: str) -> Column:
    """The string stored under ``key`` of a dictionary cell, or null.

    Only the one field is parsed, as a variant, so its JSON type can be checked: a
    number, list, dictionary or null under the key gives null. Nearly all cells are flat
    dictionaries without escapes: one regular expression reads those, at a small part of
    the cost, and the others are rewritten token by token.
    """
    col = F.col(cell) if isinstance(cell, str) else cell
    plain = F.regexp_extract(col, _plain_dictionary(key), 1)  # empty where the cell is not plain
    return (F.when(plain == "", _parsed_field(col, key))
            .when(plain.startswith("'") | plain.startswith('"'), F.substring(plain, F.lit(2), F.length(plain) - 2)))


def _parsed_field(cell: Column, key: str) -> Column:
    """The string under ``key`` of any dictionary cell, by way of JSON."""
    # Read as the only element of a list, so that text after the dictionary is an error.
    whole = F.concat(F.lit("["), literal_as_json(cell), F.lit("]"))
    field = F.transform(F.array(F.from_json(whole, f"array<struct<`{key}`: variant>>")),
                        lambda found: F.when(F.size(found) == 1, found[0][key]))[0]
    # Token rewriting runs outside generated code, where a repeated subexpression would
    # be evaluated twice; binding the field once through a lambda avoids that.
    return F.transform(F.array(field), lambda v: F.when(
        F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")))[0]
