"""Tokenizers and text clean-up as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"

# Characters removed from keywords: white space, the symbols ! " # $ % & ( ~
# and the code range U+0029..U+005F, which covers ) * + , - . / 0-9 : ; < = > ?
# @ A-Z [ \ ] ^ _ (a punctuation class whose ")-_" reads as a range).
KEYWORD_DELETE = '(?U)[\\s!"#$%&(~\\x{29}-\\x{5F}]'

# Maximal runs of Unicode letters and digits.
WORD_RUN = "[\\p{L}\\p{N}]+"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_single_space(col: Column | str) -> Column:
    """Pieces between single spaces; runs of spaces and edges give empty tokens.

    ``"a  b "`` gives ``["a", "", "b", ""]`` and ``""`` gives ``[""]``.  Tabs and
    carriage returns stay inside tokens.
    """
    return F.split(as_column(col), " ", -1)


def split_ascii_whitespace(col: Column | str) -> Column:
    """Tokens between runs of ASCII white space, with no empty tokens."""
    return F.array_remove(F.split(as_column(col), ASCII_WHITESPACE_RUN, -1), "")


def split_unicode_whitespace(col: Column | str) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    return F.regexp_extract_all(as_column(col), F.lit("(?U)\\S+"), 0)


def replace_separators(col: Column | str, separators: str = ",.-") -> Column:
    """Turn each separator character (comma, period, hyphen) into a space."""
    return F.translate(as_column(col), separators, " " * len(separators))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(as_column(col), "(?U)^\\s+|\\s+$", "")


def clean_keyword(col: Column | str) -> Column:
    """Delete white space, ``!"#$%&(~`` and U+0029..U+005F from a token."""
    return F.regexp_replace(as_column(col), KEYWORD_DELETE, "")


def lower_words(col: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(as_column(col)), F.lit(WORD_RUN), 0)


def hashtags(col: Column | str) -> Column:
    """Lower-cased single-space tokens that start with ``#``.

    Trailing punctuation stays part of the tag (``#Goal!`` gives ``#goal!``).
    """
    tokens = F.transform(split_single_space(col), lambda t: F.lower(t))
    return F.filter(tokens, lambda t: t.startswith("#"))


def simple_lower(col: Column | str) -> Column:
    """Lower case character by character (Unicode simple mapping).

    Full lower-casing turns a final capital sigma into another letter than
    elsewhere, and a dotted capital I into two characters.
    """
    return F.lower(F.translate(as_column(col), "\u03a3\u0130", "\u03c3i"))
