"""Bounded-memory estimates: frequent items, distinct counts and quantiles.

All three are built-in aggregate sketches, so they combine map-side and ship
fixed-size summaries through the shuffle. Summaries can also be stored per hour
or day and merged over any period later, without reading the pings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.dates import day_date

# Items tracked by the frequent-items sketch; its count error is about
# 3.5 / (tracked map size) of the total.
FREQUENT_ITEMS_TRACKED = 10_000
# Distinct-count summaries have 2^12 registers, for a standard error of about 1.6 %.
REACH_REGISTERS_LOG = 12


def frequent_items(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Items holding at least ``threshold`` of the non-null values, with estimates.

    ``approx_top_k`` keeps a frequent-items sketch per partition and merges
    them; counts are within about 0.0003 of the total. Reporting items whose
    estimate reaches 95% of the threshold returns every item at or above the
    threshold and none far below it.
    """
    k = max(10, int(2.0 / threshold))
    values = df.where(F.col(col).isNotNull())
    agg = values.agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {FREQUENT_ITEMS_TRACKED})").alias("_top"),
        F.count(F.lit(1)).alias("_n"))
    items = agg.select(F.explode("_top").alias("_it"), "_n")
    est = F.col("_it.count").cast("double")
    return items.where(est >= F.lit(threshold * 0.95) * F.col("_n")).select(
        F.col("_it.item").alias(col), est.alias("est_pings"), (est / F.col("_n")).alias("est_share"))


def approx_distinct(df: DataFrame, keys: list[str], col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per ``keys``."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per ``keys`` (values are taken from the data)."""
    q = F.percentile_approx(F.col(col), quantiles, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
    return agg.select(*keys, "visits",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def store_hourly_senders(pings: DataFrame, path: str) -> None:
    """Store one summary of the busiest subscribers for each filed hour, with its number of pings."""
    known = pings.where("msisdn is not null")
    (known.groupBy("day_id", "hour_id").agg(F.expr(f"approx_top_k_accumulate(msisdn, {FREQUENT_ITEMS_TRACKED})").alias("senders"), F.count("*").alias("pings"))
     .write.mode("append").parquet(path))


def heavy_in_period(hours: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Subscribers with about ``threshold`` of a period's pings or more, from stored hourly summaries.

    ``keys`` name the period (``day_id`` for days, nothing for all hours).
    Every subscriber at or above the threshold is found as long as the
    summary's error, 3.5 / FREQUENT_ITEMS_TRACKED of the pings for each merged
    set, stays below a twentieth of it. Columns: the keys, ``msisdn,
    est_pings, est_share``.
    """
    merged = hours.groupBy(*keys).agg(F.expr(f"approx_top_k_combine(senders, {FREQUENT_ITEMS_TRACKED})").alias("senders"), F.sum("pings").alias("pings"))
    items = merged.select(*keys, "pings", F.explode(F.expr(f"approx_top_k_estimate(senders, {max(10, int(2 / threshold))})")).alias("one"))
    share = F.col("one.count") / F.col("pings")
    return items.where(share >= 0.95 * threshold).select(*keys, F.col("one.item").alias("msisdn"), F.col("one.count").alias("est_pings"), share.alias("est_share"))


def store_daily_reach(closed: DataFrame, path: str) -> None:
    """Store one distinct-count summary of the visitors of each area and day."""
    (closed.groupBy("area_id", "day_id").agg(F.hll_sketch_agg("msisdn", F.lit(REACH_REGISTERS_LOG)).alias("visitors"))
     .write.mode("append").parquet(path))


def reach_of_spans(daily: DataFrame, days: DataFrame, span: int) -> DataFrame:
    """Estimated visitors of each area in the ``span`` days that end with each of ``days``, from stored summaries.

    Someone who came on several days counts once. Days without a date, and
    areas without a visitor in the span, have no row.
    """
    ends = days.select("day_id", day_date(F.col("day_id")).alias("day")).dropna().distinct()
    first = day_date(F.col("day_id"))
    spread = daily.select("area_id", "visitors", F.explode(F.sequence(first, F.date_add(first, span - 1))).alias("day"))
    return (spread.join(ends, "day").groupBy("area_id", "day_id").agg(F.hll_union_agg("visitors").alias("visitors"))
            .select("area_id", "day_id", F.hll_sketch_estimate("visitors").cast("double").alias("visitors_est")))
