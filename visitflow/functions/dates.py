"""Date and period helpers for partition ids (``yyyyMMdd``, ``HH``, ``yyyyMM``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition ids are local time at UTC+8.
LOCAL_OFFSET_SECONDS = 8 * 3600

# Residence snapshot selection policies.
POLICIES = ("fixed", "lag_45_days", "previous_month")


def day_date(day_id: Column) -> Column:
    """``yyyyMMdd`` text to a date (null when malformed)."""
    return F.try_to_date(day_id, "yyyyMMdd") if hasattr(F, "try_to_date") else F.to_date(day_id, "yyyyMMdd")


def hour_start_epoch(day_id: Column, hour_id: Column) -> Column:
    """Epoch second at which local hour (day_id, hour_id) begins, local = UTC+8."""
    days = F.datediff(day_date(day_id), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + hour_id.cast("bigint") * 3600 - LOCAL_OFFSET_SECONDS


def month_for_policy(day_id: Column, policy: str, fixed_month: str) -> Column:
    """Residence snapshot month (``yyyyMM``) chosen for a day under a policy.

    * ``fixed``: the given month, whatever the day.
    * ``lag_45_days``: the month of the day minus 45 days.
    * ``previous_month``: the calendar month before the day's month.
    """
    d = day_date(day_id)
    if policy == "fixed":
        return F.lit(fixed_month)
    if policy == "lag_45_days":
        return F.date_format(F.date_sub(d, 45), "yyyyMM")
    if policy == "previous_month":
        return F.date_format(F.add_months(F.trunc(d, "month"), -1), "yyyyMM")
    raise ValueError(f"unknown residence policy {policy!r}; expected one of {POLICIES}")
