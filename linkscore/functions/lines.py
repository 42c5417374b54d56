"""Column expressions for edge-list text lines.

An edge-list line is ``src dst`` separated by ASCII whitespace, optionally
followed by whitespace and anything else.  Ids are signed 64-bit integers
written with an optional sign and ASCII digits; leading zeros are allowed.
Only a ``#`` in the first column makes a comment.  Everything else is
malformed: blank lines, a leading blank, one token, commas, decimals,
``5 9#x``, numbers beyond 64 bits, non-ASCII digits.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
NOT_WHITESPACE = "[^ \\t\\n\\x0B\\f\\r]"
INTEGER_TOKEN = "^[+-]?[0-9]+$"
EDGE_LINE = (
    "(?s)^[+-]?[0-9]+" + WHITESPACE + "+[+-]?[0-9]+(" + WHITESPACE + ".*)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_comment(value: Column | str) -> Column:
    """True when the line's first character is ``#``."""
    return _col(value).startswith("#")


def first_token(value: Column | str) -> Column:
    """Text before the first whitespace run (empty when the line starts with one)."""
    return F.regexp_extract(_col(value), "^(" + NOT_WHITESPACE + "*)", 1)


def second_token(value: Column | str) -> Column:
    """Text after the first whitespace run, up to the next one; empty if absent."""
    return F.regexp_extract(
        _col(value), "^" + NOT_WHITESPACE + "*" + WHITESPACE + "+(" + NOT_WHITESPACE + "*)", 1
    )


def parse_id(token: Column) -> Column:
    """A token as a signed 64-bit id, or null when it is not one.

    The token must be an optional sign followed by ASCII digits; anything
    else, including an empty token or a value beyond 64 bits, gives null.
    """
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("long"))


def parse_src(value: Column | str) -> Column:
    return parse_id(first_token(value))


def parse_dst(value: Column | str) -> Column:
    return parse_id(second_token(value))


def is_edge_line(value: Column | str) -> Column:
    """True when a line has the strict edge shape and both ids fit 64 bits."""
    v = _col(value)
    return (
        v.rlike(EDGE_LINE)
        & parse_src(v).isNotNull()
        & parse_dst(v).isNotNull()
    )


def line_kind(value: Column | str) -> Column:
    """``'comment'``, ``'edge'`` or ``'malformed'``."""
    v = _col(value)
    return (
        F.when(is_comment(v), F.lit("comment"))
        .when(is_edge_line(v), F.lit("edge"))
        .otherwise(F.lit("malformed"))
    )


__all__ = [
    "WHITESPACE",
    "INTEGER_TOKEN",
    "EDGE_LINE",
    "is_comment",
    "first_token",
    "second_token",
    "parse_id",
    "parse_src",
    "parse_dst",
    "is_edge_line",
    "line_kind",
]
