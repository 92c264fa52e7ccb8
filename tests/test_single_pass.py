"""Queries compute the visits once, and groupings get more tasks as a table grows."""

import re

import pytest
from pyspark.sql import functions as F

from visitflow.operators import sizing
from visitflow.plans import areas, common, jobs, residence, storage
from visitflow.sources import tables


def ping_reads(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "occur_time" in line for line in plan.splitlines())


def test_day_over_day_reads_the_pings_for_visits_and_for_feed_days(spark, sf0001):
    assert ping_reads(areas.area_day_over_day(spark, sf0001)) == 2


def test_residence_coverage_reads_the_pings_once(spark, sf0001):
    assert ping_reads(residence.residence_coverage(spark, sf0001)) == 1


@pytest.mark.parametrize("group_bytes, more", [(1 << 40, False), (64, True)])
def test_larger_tables_are_grouped_in_more_tasks(spark, scratch, monkeypatch, group_bytes, more):
    spark.range(2000).write.parquet(scratch + "/rows")
    monkeypatch.setattr(sizing, "GROUPING_BYTES", group_bytes)
    dealt = sizing.dealt_for_grouping(spark.read.parquet(scratch + "/rows"), "id")
    tasks = dealt.select(F.spark_partition_id().alias("task")).distinct().count()
    assert dealt.count() == 2000 and (tasks > spark.sparkContext.defaultParallelism) == more


@pytest.mark.parametrize("query, keys", [(areas.area_stays_smoothed, 2), (common.hourly_changes, 3)])
def test_larger_feeds_are_sorted_in_more_tasks_and_moved_once(spark, sf0001, monkeypatch, query, keys):
    monkeypatch.setattr(sizing, "GROUPING_BYTES", 1024)
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    moves = re.findall(r"Exchange hashpartitioning\((msisdn#\d+, .*?), (\d+)\)", plan)
    assert [keys_of.count("#") for keys_of, _ in moves] == [keys] and int(moves[0][1]) > 20


@pytest.mark.parametrize("query, passes", [(common.hourly_changes, 1), (common.visit_intervals, 2)])
def test_passes_sort_by_numbers_before_text(spark, sf0001, query, passes):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Sort \[(\w+)#[^\]]*day_id", plan) == ["group"] * passes


def test_rows_of_unknown_size_are_grouped_too(spark):
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (1,), (2,)]), "id long")
    assert sizing.dealt_for_grouping(rows, "id").distinct().count() == 2


def test_the_daily_job_takes_its_days_from_the_hourly_job(spark, monkeypatch):
    # Made-up pings: one visit on the first day, no valid ping on the second.
    ping = lambda user, county, second, cell, day: (user, county, f"{1772294400 + second}000", cell, "330000", day, "00")
    pings = spark.createDataFrame(
        [ping("u1", "330101", 0, "cellA", "20260301"), ping("u1", "330101", 0, "cellA", "20260301"), ping("u1", "330101", 60, "cellB", "20260301"),
         ping(None, "330101", 0, "cellA", "20260301"), ping("u1", None, 0, "cellA", "20260302"), ping(None, "330101", 0, "cellA", "20260302")],
        ", ".join(f"{c} string" for c in tables.PING_COLUMNS))
    lines = spark.createDataFrame([(1, "A,Lake,330101,cellA")], "seq int, line string")
    records = spark.createDataFrame([("202601", "u1,330101,330102")] * 2, "month_id string, line string")
    days, run = [], jobs.run_daily_job
    monkeypatch.setattr(jobs, "run_daily_job", lambda *inputs, **named: days.extend(run(*inputs, **named)))
    monkeypatch.delattr(jobs, "filed_days")  # it goes through all pings
    visits = storage.visits_from_inputs(spark, pings, lines, spark.createDataFrame([], "msisdn string"), records)
    assert [(r.msisdn, r.area_id, r.stay_seconds, r.day_id) for r in visits.collect()] == [("u1", "A", 60, "20260301")] * 2
    assert days == ["20260301", "20260302"]
