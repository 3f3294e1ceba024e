"""Integer tokens of text lines.

A token is a maximal run of characters other than ASCII white space.  It is
an integer when it is an optional sign followed by ASCII digits and its value
fits a signed 64-bit integer; anything else (words, decimals, exponents, hex,
other scripts' digits, overflowing values) is not an integer and yields null
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.text import as_column, split_ascii_whitespace

INTEGER_TOKEN = "^[+-]?[0-9]+$"

# Exact integer type for squares and sums of squares of 64-bit values.
EXACT = "decimal(38,0)"


def integer_tokens(col: Column | str) -> Column:
    """All ASCII-white-space tokens of a line (integers or not)."""
    return split_ascii_whitespace(col)


def to_integer(token: Column | str) -> Column:
    """The token's value as bigint, or null when it is not an integer token."""
    token = as_column(token)
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def residue(x: Column | str, modulus: int = 10) -> Column:
    """``x mod modulus`` taken non-negative (``-3 mod 10`` is 7)."""
    return F.pmod(as_column(x), F.lit(modulus)).cast("int")


def exact_square(x: Column | str) -> Column:
    """``x * x`` with no overflow for any 64-bit ``x``."""
    wide = as_column(x).cast("decimal(19,0)")
    return (wide * wide).cast(EXACT)
