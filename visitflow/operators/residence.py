"""Home/work snapshots and the work region of a visit.

A snapshot line is ``msisdn,residence,workplace``. Lines with fewer than
three fields lose both values (``'0'``). A visit's work region is its own
county when that county occurs inside the residence or workplace text
(values may list several counties or carry a township suffix), otherwise the
first six characters of the workplace. Subscribers without a line get
``'0'``; one with k lines gets each visit k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.dates import POLICIES, month_for_policy
from visitflow.functions.text import field, split_fields, strip_outer
from visitflow.operators.sizing import dealt_for_grouping

UNKNOWN = "0"
DEFAULT_RES_MONTH = "202601"
VISIT_COLUMNS = ("msisdn", "enter_time", "leave_time", "stay_seconds", "county_code",
                 "work_region_code", "area_id", "trip_flag", "prov_code", "day_id")


def parse_residence(lines: DataFrame) -> DataFrame:
    """``month_id, msisdn, residence, workplace`` from raw snapshot lines."""
    fields = split_fields(strip_outer(F.col("line")))
    full = F.size(fields) >= 3
    return lines.select(
        "month_id",
        field(fields, 0).alias("msisdn"),
        F.when(full, field(fields, 1)).otherwise(F.lit(UNKNOWN)).alias("residence"),
        F.when(full, field(fields, 2)).otherwise(F.lit(UNKNOWN)).alias("workplace"),
    )


def work_region(county: F.Column, residence: F.Column, workplace: F.Column) -> F.Column:
    """County if found in residence or workplace, else workplace's first six characters."""
    found = F.coalesce(residence.contains(county), F.lit(False)) | \
        F.coalesce(workplace.contains(county), F.lit(False))
    return F.when(found, county).otherwise(F.substring(workplace, 1, 6))


def attach_work_region(intervals: DataFrame, residence: DataFrame,
                       month_key: str | None = None) -> DataFrame:
    """Join visits to parsed residence rows and derive ``work_region_code``.

    ``residence`` has ``msisdn, residence, workplace`` and, when
    ``month_key`` is given, a ``month_id`` matched against the visits'
    ``month_key`` column. The join is a shuffled left join on the subscriber;
    the planner broadcasts the snapshot only when its statistics are small.
    """
    res = residence.select(
        F.col("msisdn").alias("_r_msisdn"),
        *([F.col("month_id").alias("_r_month")] if month_key else []),
        F.col("residence").alias("_residence"), F.col("workplace").alias("_workplace"))
    cond = F.col("msisdn") == F.col("_r_msisdn")
    if month_key:
        cond = cond & (F.col(month_key) == F.col("_r_month"))
    joined = intervals.join(res, cond, "left")
    residence_v = F.coalesce(F.col("_residence"), F.lit(UNKNOWN))
    workplace_v = F.coalesce(F.col("_workplace"), F.lit(UNKNOWN))
    # A matched line always has both values; an unmatched visit gets '0' for both.
    residence_v = F.when(F.col("_r_msisdn").isNull(), F.lit(UNKNOWN)).otherwise(residence_v)
    workplace_v = F.when(F.col("_r_msisdn").isNull(), F.lit(UNKNOWN)).otherwise(workplace_v)
    return joined.select(
        "msisdn", "enter_time", "leave_time", "stay_seconds", "county_code",
        work_region(F.col("county_code"), residence_v, workplace_v).alias("work_region_code"),
        "area_id", "trip_flag", "prov_code", "day_id")


def daily_visits(intervals: DataFrame, residence: DataFrame, month_id: str = DEFAULT_RES_MONTH) -> DataFrame:
    """Visits with a work region from the snapshot of one month."""
    snapshot = residence.where(F.col("month_id") == F.lit(month_id)).drop("month_id")
    return attach_work_region(intervals, snapshot)


def visits_last_known(intervals: DataFrame, residence: DataFrame) -> DataFrame:
    """Visits with the subscriber's latest record from before the month of the visit.

    That month may lie any distance back and differ between subscribers; of
    several lines of it the one with the largest residence, then workplace,
    counts, so no visit is repeated. ``residence_month`` names it; it is null,
    and the work region '0', for subscribers without an earlier record.
    Records are gathered per subscriber first, one for each month, so the
    visits are joined once and on equal subscribers only.
    """
    months = residence.dropna(subset=["msisdn", "month_id"]).groupBy("msisdn", "month_id").agg(F.max(F.struct("residence", "workplace")).alias("record"))
    records = months.groupBy("msisdn").agg(F.collect_list(F.struct("month_id", "record")).alias("records"))
    earlier = F.filter("records", lambda r: r["month_id"] < F.substring("day_id", 1, 6))
    region = work_region(F.col("county_code"), F.coalesce("last.record.residence", F.lit(UNKNOWN)), F.coalesce("last.record.workplace", F.lit(UNKNOWN)))
    return (intervals.join(records, "msisdn", "left").withColumn("last", F.array_max(earlier))
            .select(*intervals.columns, region.alias("work_region_code"), F.col("last.month_id").alias("residence_month")))


def day_months(days: DataFrame, policy: str, fixed_month: str = DEFAULT_RES_MONTH) -> DataFrame:
    """``day_id, month_id``: the snapshot month a policy picks for each day."""
    if policy not in POLICIES:
        raise ValueError(f"unknown residence policy {policy!r}; expected one of {POLICIES}")
    return days.select("day_id", month_for_policy(F.col("day_id"), policy, fixed_month).alias("month_id"))


def daily_visits_by_policy(intervals: DataFrame, residence: DataFrame, policy: str,
                           fixed_month: str = DEFAULT_RES_MONTH) -> DataFrame:
    """Visits whose snapshot month is chosen per day by ``policy``.

    Each day's month is a column, so days mapped to different months join
    different snapshots in one pass; the month becomes a second join key.
    """
    with_month = intervals.withColumn(
        "_month", month_for_policy(F.col("day_id"), policy, fixed_month))
    return attach_work_region(with_month, residence, month_key="_month")


def residence_month_policy(days: DataFrame, residence: DataFrame,
                           fixed_month: str = DEFAULT_RES_MONTH) -> DataFrame:
    """Per day and policy: the chosen snapshot month and whether it has lines."""
    per_policy = None
    for policy in POLICIES:
        part = days.select("day_id", F.lit(policy).alias("policy"),
                           month_for_policy(F.col("day_id"), policy, fixed_month).alias("month_id"))
        per_policy = part if per_policy is None else per_policy.unionByName(part)
    months = residence.select(F.col("month_id").alias("_m")).distinct().withColumn("_present", F.lit(True))
    joined = per_policy.join(months, F.col("month_id") == F.col("_m"), "left")
    return joined.select("day_id", "policy", "month_id",
                         F.coalesce(F.col("_present"), F.lit(False)).alias("available"))


def residence_duplicates(parsed: DataFrame) -> DataFrame:
    """Subscribers with two or more lines in a month."""
    grouped = parsed.groupBy("month_id", "msisdn").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct("residence", "workplace")).alias("n_distinct"))
    return grouped.where(F.col("n_lines") >= 2)


def snapshot_from_pings(valid: DataFrame) -> DataFrame:
    """The county each subscriber is in most at night and by day: ``month_id, msisdn, residence, workplace``.

    ``valid`` holds validated pings. Presence counts in hours as filed, so
    more pings in an hour add nothing; ties go to the smallest county.
    """
    place = ("msisdn", "county_code", "day_id", "hour_id")
    hours = dealt_for_grouping(valid.select(*place), *place).distinct()
    by_day = F.col("hour_id").between("08", "19")
    counts = hours.groupBy(F.substring("day_id", 1, 6).alias("month_id"), "msisdn", "county_code").agg(
        F.count_if(~by_day).alias("night"), F.count_if(by_day).alias("day"))

    def most(hours: str) -> F.Column:
        place = F.struct((-F.col(hours)).alias("order"), F.col("county_code").alias("county"))
        return F.coalesce(F.min(F.when(F.col(hours) > 0, place))["county"], F.lit(UNKNOWN))

    return counts.groupBy("month_id", "msisdn").agg(most("night").alias("residence"), most("day").alias("workplace"))
