"""Column expressions for cleaning and parsing manually edited text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    replace,
    substring,
    try_url_decode,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Trimming by a character set is slow, so skip it in the common case where both ends are visible ASCII.
    first_visible, last_visible = (
        substring(text.cast("binary"), pos, 1).between(lit(b"!"), lit(b"~"))
        for pos in (1, -1)
    )
    return when(first_visible & last_visible, text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a string so that object types and countries compare consistently."""
    return upper(trimmed(text))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if malformed. A plain cast would also accept ``1d`` and ``NaN``."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def percent_decode(text: Column) -> Column:
    """Decode ``%xx`` escapes in a path segment. Unlike form decoding, this preserves plus signs."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
