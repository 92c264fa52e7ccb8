"""Validation predicates for raw pings.

A ping is usable when its time starts with ten ASCII digits, its county is
exactly six ASCII digits, its cell key has at least five characters and the
subscriber is known. Regular expressions are anchored with ``\\A``/``\\z``
because ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a ping is rejected, in the order they are tested.
REJECT_REASONS = ("bad_time", "bad_county", "bad_cell", "denylisted", "null_msisdn")


def time_ok(occur_time: Column) -> Column:
    """Time has at least ten characters and the first ten are digits 0-9."""
    return F.coalesce(occur_time.rlike(r"\A[0-9]{10}"), F.lit(False))


def county_ok(county_code: Column) -> Column:
    """County is exactly six ASCII digits."""
    return F.coalesce(county_code.rlike(r"\A[0-9]{6}\z"), F.lit(False))


def cell_ok(cell_key: Column) -> Column:
    """Cell key has five or more characters, blanks included."""
    return F.coalesce(F.length(cell_key) >= 5, F.lit(False))


def epoch_seconds(occur_time: Column) -> Column:
    """The first ten characters of the time as epoch seconds."""
    return F.substring(occur_time, 1, 10).try_cast("bigint")


def handset_number(msisdn: Column) -> Column:
    """Eleven characters, starting with 1, not a machine prefix (10, 1410, 1441)."""
    return F.coalesce(
        (F.length(msisdn) == 11)
        & msisdn.startswith("1")
        & ~msisdn.startswith("10")
        & ~msisdn.startswith("1410")
        & ~msisdn.startswith("1441"),
        F.lit(False),
    )


def first_failure(occur_time: Column, county_code: Column, cell_key: Column,
                  denied: Column, msisdn: Column) -> Column:
    """Name of the first failing check, or null for a valid ping."""
    return (
        F.when(~time_ok(occur_time), F.lit("bad_time"))
        .when(~county_ok(county_code), F.lit("bad_county"))
        .when(~cell_ok(cell_key), F.lit("bad_cell"))
        .when(denied, F.lit("denylisted"))
        .when(msisdn.isNull(), F.lit("null_msisdn"))
    )
