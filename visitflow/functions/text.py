"""String helpers for comma-separated text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_OUTER_BLANKS = r"^\s+|\s+$"


def strip_outer(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF).

    ``trim`` only removes spaces, so a regular expression is used instead.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_BLANKS, "")


def split_fields(col: Column | str) -> Column:
    """Split on ',' keeping empty and trailing fields, like ``str.split(',')``."""
    return F.split(F.col(col) if isinstance(col, str) else col, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the record is shorter."""
    return F.get(fields, index)


def join_fields(*cols: Column) -> Column:
    """Join values with ',' writing null as an empty field.

    ``concat_ws`` skips nulls, which would shift later fields; every value is
    therefore coalesced to the empty string first.
    """
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
