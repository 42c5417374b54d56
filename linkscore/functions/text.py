"""Rank text: one ``id rank`` line per vertex.

The rank is written as Java prints a double: the shortest digits that read
back to the same value, in exponent form below ``1e-3`` or from ``1e7`` up
(``5.0E-4``, ``0.0123``).  Spark's double-to-string cast prints exactly this
form, and its string-to-double cast reads both plain and exponent notation
back to the identical double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_LINE = "^[+-]?[0-9]+ [^ \\t]+$"


def rank_text(rank: Column | str) -> Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    return rank.cast("double").cast("string")


def rank_line(id_col: Column | str = "id", rank_col: Column | str = "rank") -> Column:
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat_ws(" ", id_col.cast("string"), rank_text(rank_col))


def parse_rank_line_id(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.get(F.split(value, " "), 0).try_cast("long")


def parse_rank_line_rank(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.get(F.split(value, " "), 1).try_cast("double")


__all__ = ["RANK_LINE", "rank_text", "rank_line", "parse_rank_line_id", "parse_rank_line_rank"]
