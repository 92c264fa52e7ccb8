"""Batch jobs: text layouts, rerun modes, resume and catalog sync."""

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from visitflow.plans import jobs
from visitflow.sinks import catalog
from visitflow.sources import tables


def inputs(spark, data_dir):
    return (tables.read_pings(spark, data_dir), tables.read_cell_area_lines(spark, data_dir),
            tables.read_skip_subscribers(spark, data_dir))


def test_malformed_lines_are_set_aside(spark, scratch):
    root = os.path.join(scratch, "hourly")
    leaf = os.path.join(root, "day_id=20240101", "area_type=area", "hour_id=00")
    os.makedirs(leaf)
    with open(os.path.join(leaf, "part-0"), "w") as fh:
        fh.write("u1,100,A,110101,110000\nu1,xyz,A,110101,110000\nu1,100,A\nu2,200,B,110102,\n")
    rows, rejected = jobs.read_hourly_table(spark, root)
    assert sorted((r.msisdn, r.enter_time, r.prov_code) for r in rows.collect()) == [
        ("u1", 100, "110000"), ("u2", 200, None)]
    assert rejected.count() == 2


def test_daily_overwrite_replaces_only_rerun_days(spark, scratch):
    def visits(rows):
        return spark.createDataFrame(
            rows, "msisdn string, enter_time long, leave_time long, stay_seconds long, county_code string, "
                  "work_region_code string, area_id string, trip_flag int, prov_code string, day_id string")
    root = os.path.join(scratch, "daily")
    old = visits([("u1", 1, 2, 1, "c", "w", "A", 1, "p", "d1"), ("u2", 1, 2, 1, "c", "w", "A", 1, "p", "d2"),
                  ("u3", 1, 2, 1, "c", "w", "A", 1, "p", "d3")])
    jobs.write_daily(spark, old, ["d1", "d2", "d3"], root, None)
    new = visits([("u9", 5, 6, 1, "c", "w", "B", 1, "p", "d1")])
    jobs.write_daily(spark, new, ["d1", "d2"], root, None, mode="overwrite")
    rows, _ = jobs.read_daily_table(spark, root)
    assert sorted((r.msisdn, r.day_id) for r in rows.collect()) == [("u3", "d3"), ("u9", "d1")]
    jobs.write_daily(spark, new, ["d1", "d2"], root, None, mode="overwrite")
    rows, _ = jobs.read_daily_table(spark, root)
    assert sorted((r.msisdn, r.day_id) for r in rows.collect()) == [("u3", "d3"), ("u9", "d1")]


@pytest.mark.parametrize("mode", ["error", "overwrite"])
def test_chosen_days_are_built_from_their_own_change_points(spark, scratch, mode):
    row = lambda user, time, area, day: (user, time, area, "330101", None, day, "area", "08")
    changes = spark.createDataFrame(
        [row(user, time, area, day) for day in ("d1", "d2", "d3") for user, time, area in (("u1", 10, "A"), ("u1", 20, "0"), (None, 10, "A"), (None, 20, "0"))],
        "msisdn string, enter_time long, area_id string, county_code string, prov_code string, day_id string, area_type string, hour_id string")
    residence_lines = spark.createDataFrame([("202601", "u1,330101,330101")] * 2, "month_id string, line string")
    root = os.path.join(scratch, "daily")
    jobs.run_daily_job(spark, changes, residence_lines, root, days=["d1"])
    assert [name for name in os.listdir(root) if name.startswith("day_id=")] == ["day_id=d1"]
    kept = sorted(os.listdir(os.path.join(root, "day_id=d1")))
    assert jobs.run_daily_job(spark, changes, residence_lines, root, days=["d2", "d4"], mode=mode) == ["d2", "d4"]
    assert sorted(name for name in os.listdir(root) if name.startswith("day_id=")) == ["day_id=d1", "day_id=d2", "day_id=d4"]
    assert sorted(os.listdir(os.path.join(root, "day_id=d1"))) == kept
    # Two home/work lines repeat each visit; a change point without a subscriber makes none.
    assert sorted((r.msisdn, r.day_id) for r in jobs.read_daily_table(spark, root)[0].collect()) == [("u1", "d1")] * 2 + [("u1", "d2")] * 2


def test_resume_skips_what_a_stopped_run_completed(spark, sf0001, scratch, monkeypatch):
    pings, conf, skip = inputs(spark, sf0001)
    few = jobs.restrict_hours(pings, [("20260227", "10"), ("20260227", "11"), ("20260228", "10"), ("20260301", "10")])
    root, write = os.path.join(scratch, "hourly"), jobs.write_hourly

    def stops(spark, changes, hours, *args, **named):
        if hours[0][0] == "20260228":
            write(spark, changes.limit(3), hours, *args, **named)
            raise RuntimeError("stopped")
        write(spark, changes, hours, *args, **named)

    monkeypatch.setattr(jobs, "write_hourly", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_hourly_job(spark, few, conf, skip, root)
    monkeypatch.setattr(jobs, "write_hourly", write)
    assert jobs.run_hourly_job(spark, few, conf, skip, root, resume=True) == [("20260228", "10"), ("20260301", "10")]
    rows, _ = jobs.read_hourly_table(spark, root)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, jobs.hourly_changes_from_inputs(few, conf, skip).collect()))
    assert jobs.run_hourly_job(spark, few, conf, skip, root, resume=True) == []
    # An overwrite that stops makes its hour incomplete again.
    jobs.start_hours(spark, root, [("20260301", "10")])
    assert ("20260301", "10") not in jobs.completed_hours(spark, root)


def test_a_year_of_hours_plans_quickly(spark, sf0001):
    pings = tables.read_pings(spark, sf0001)
    hours = [(f"2026{month:02}{day:02}", f"{hour:02}") for month in range(1, 13) for day in range(1, 29) for hour in range(24)]
    started = time.monotonic()
    assert jobs.restrict_hours(pings, hours).count() == pings.count()
    assert time.monotonic() - started < 60


def test_every_period_gets_its_number_of_files(spark, data_root, scratch):
    pings, conf, skip = inputs(spark, os.path.join(data_root, "sf0.01"))
    hourly, daily = os.path.join(scratch, "hourly"), os.path.join(scratch, "daily")
    hours = jobs.run_hourly_job(spark, pings, conf, skip, hourly)
    changes, _ = jobs.read_hourly_table(spark, hourly)
    days = jobs.run_daily_job(spark, changes, tables.read_residence_lines(spark, os.path.join(data_root, "sf0.01")), daily)
    files = lambda *path: len([n for n in os.listdir(os.path.join(*path)) if n.startswith("part-")])
    assert {files(hourly, f"day_id={d}", "area_type=area", f"hour_id={h}") for d, h in hours} == {8}
    assert {files(daily, f"day_id={d}") for d in days} == {16}


def test_ingest_resume(spark, sf0001, scratch):
    pings = tables.read_pings(spark, sf0001)
    hours = jobs.filed_hours(pings)[:3]
    source = os.path.join(scratch, "source")
    jobs.restrict_hours(pings, hours).write.partitionBy("day_id", "hour_id").parquet(source)
    table_root = os.path.join(scratch, "table")
    jobs.ingest_partition(spark, source, hours[0][0], hours[0][1], table_root)
    half = jobs.read_source_partition(spark, source, *hours[1]).limit(5) \
        .withColumns({"day_id": F.lit(hours[1][0]), "hour_id": F.lit(hours[1][1])})
    half.write.partitionBy("day_id", "hour_id").mode("append").parquet(table_root)
    table = f"p_{uuid.uuid4().hex[:8]}"
    assert jobs.ingest_all(spark, source, table_root, table, resume=True) == hours[1:]
    got = sorted(map(tuple, jobs.read_ping_table(spark, table_root).collect()), key=str)
    want = sorted(map(tuple, jobs.restrict_hours(pings, hours).select(*tables.PING_COLUMNS).collect()), key=str)
    assert got == want
    assert spark.table(table).count() == len(want)


def test_hours_of_a_day_are_ingested_together(spark, scratch):
    row = ("p", "330101", "1772294400000", "cellA", "330000")
    for hour in ("08", "09", "10"):
        spark.createDataFrame([row] if hour != "10" else [], jobs.PING_SOURCE_DDL).write.parquet(f"{scratch}/source/day_id=20260301/hour_id={hour}")
    for resume in (False, True):
        root = f"{scratch}/table-{resume}"
        assert len(jobs.ingest_all(spark, f"{scratch}/source", root, resume=resume)) == 3
        assert {number for number in jobs._attempts(spark, root)["finished"].values()} == {1}
        assert sorted(r.hour_id for r in jobs.read_ping_table(spark, root).collect()) == ["08", "09"]


def test_resumed_ingest_reads_the_rows_only_to_write_them(spark, scratch, monkeypatch):
    row = ("p", "330101", "1772294400000", "cellA", "330000")
    folder = "day_id=20260301/hour_id="
    for hour, rows in (("08", [row, row]), ("09", []), ("10", [])):
        spark.createDataFrame(rows, jobs.PING_SOURCE_DDL).write.parquet(f"{scratch}/source/{folder}{hour}")
    for hour in ("08", "09"):  # left by a stopped run
        spark.createDataFrame([row], jobs.PING_SOURCE_DDL).write.parquet(f"{scratch}/table/{folder}{hour}")
    monkeypatch.delattr(jobs, "filed_hours")  # it goes through all rows
    jobs.ingest_all(spark, f"{scratch}/source", f"{scratch}/table", resume=True)
    assert [r.hour_id for r in jobs.read_ping_table(spark, f"{scratch}/table").collect()] == ["08", "08"]
    assert os.path.isdir(f"{scratch}/table/{folder}10")


def test_merges_rewrite_and_place_only_the_cities_they_touch(spark, scratch):
    from visitflow.plans import trips
    ddl = "ts long, uuid string, rider string, driver string, fare double, city string, batch_seq int"
    name = f"trips_{uuid.uuid4().hex[:8]}"
    merge = lambda *rows: sorted(map(tuple, trips.merge_into_table(spark, name, scratch, spark.createDataFrame(rows, ddl)).collect()), key=str)

    def places():
        return {city: spark.sql(f"DESCRIBE FORMATTED {name} PARTITION (city = {city})").where("col_name = 'Location'").first().data_type
                for city in ("'sf'", "'St. John\\'s %'", "null")}

    merge((10, "k1", "r", "d", 30.0, "sf", 5), (5, "k1", "r", "d", 1.0, "St. John's %", 5), (5, "k3", None, "d", 1.0, None, 5))
    before = places()
    # An older version and an equal version from an earlier batch arrive later.
    late = (9, "k1", "r", "d", 99.0, "sf", 6), (10, "k1", "r", "d", 1.0, "sf", 3), (1, "k2", "r", "d", None, "sf", 6)
    once = merge(*late)
    assert once == sorted([(1, "k2", "r", "d", None, "sf"), (10, "k1", "r", "d", 30.0, "sf"), (5, "k1", "r", "d", 1.0, "St. John's %"),
                           (5, "k3", None, "d", 1.0, None)], key=str)
    assert {city for city, place in places().items() if place != before[city]} == {"'sf'"}
    assert merge(*late) == once


def test_quarantine_table_is_partitioned(spark, sf0001, scratch):
    from visitflow.plans import feed
    root = os.path.join(scratch, "q")
    rows = feed.ping_quarantine(spark, sf0001, root)
    n = rows.count()
    assert n > 0
    assert any(name.startswith("day_id=") for name in os.listdir(root))
    feed.ping_quarantine(spark, sf0001, root)
    assert spark.read.parquet(root).count() == 2 * n


def test_command_line_on_a_catalog_table_and_text_folders(spark, sf0001, scratch):
    from visitflow.__main__ import main
    name = f"pings_{uuid.uuid4().hex[:8]}"
    pings = tables.read_pings(spark, sf0001, "20260228").where("hour_id between '09' and '12'")
    pings.write.partitionBy("day_id", "hour_id").option("path", f"{scratch}/pings").saveAsTable(name)
    lines = tables.read_cell_area_lines(spark, sf0001)
    lines.orderBy("seq").select("line").coalesce(1).write.text(f"{scratch}/config")
    tables.read_residence_lines(spark, sf0001).select("line", "month_id").write.partitionBy("month_id").text(f"{scratch}/residence")
    assert main(["hourly", "--resume", "--pings-table", name, "--config-text", f"{scratch}/config", "--data", sf0001,
                 "--out", f"{scratch}/hourly"]) == 0
    assert main(["daily", "20260228", "--changes", f"{scratch}/hourly", "--residence-text", f"{scratch}/residence",
                 "--out", f"{scratch}/daily"]) == 0
    changes = jobs.hourly_changes_from_inputs(pings, lines, tables.read_skip_subscribers(spark, sf0001))
    want = jobs.daily_visits_from_changes(changes, tables.read_residence_lines(spark, sf0001))
    visits, _ = jobs.read_daily_table(spark, f"{scratch}/daily")
    assert sorted(map(str, visits.collect())) == sorted(map(str, want.select(visits.columns).collect())) != []
