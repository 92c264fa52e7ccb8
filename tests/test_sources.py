"""Text sources, trajectory round trips and table views."""

import os
import uuid

from visitflow.operators import keyed, lookup, trajectory
from visitflow.plans import jobs
from visitflow.plans.common import hourly_changes
from visitflow.sources import tables, text


def test_config_text_order_follows_files_and_lines(spark, scratch):
    folder = os.path.join(scratch, "conf")
    os.makedirs(os.path.join(folder, "a"))
    os.makedirs(os.path.join(folder, "b"))
    with open(os.path.join(folder, "a", "part-1"), "w") as fh:
        fh.write("A,x,110100,C10001\nB,x,110100,C10002\n")
    with open(os.path.join(folder, "b", "part-1"), "w") as fh:
        fh.write("C,x,110100,C10001\nabc\nD,x,110100,C10002\r\n")
    lines = text.read_config_lines(spark, os.path.join(folder, "*", "*"))
    got = {(r.prov_prefix, r.cell_key): r.area_id for r in lookup.cell_area_lookup(lines).collect()}
    assert got == {("11", "C10001"): "C", ("11", "C10002"): "D"}
    assert [r.reason for r in lookup.config_rejects(lines).collect()] == ["short"]


def test_residence_text_folders(spark, scratch):
    root = os.path.join(scratch, "res")
    os.makedirs(os.path.join(root, "month_id=202601"))
    with open(os.path.join(root, "month_id=202601", "part-0"), "w") as fh:
        fh.write("u1,110101,120102\nu2,110101\n")
    got = sorted(tuple(r) for r in text.read_residence_text(spark, root).collect())
    assert got == [("202601", "u1,110101,120102"), ("202601", "u2,110101")]


def test_trajectories_flatten_back_to_change_points(spark, sf0001):
    changes = hourly_changes(spark, sf0001)
    flat = trajectory.flatten_trajectories(trajectory.day_trajectories(changes)).drop("position")
    want = changes.select("msisdn", "day_id", "enter_time", "area_id", "county_code", "hour_id")
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_snapshot_view_resolves_on_read(spark, sf0001):
    name = f"trips_now_{uuid.uuid4().hex[:8]}"
    changes = tables.read_trip_changes(spark, sf0001)
    keyed.register_snapshot_view(changes, name)
    assert spark.table(name).count() == changes.select("city", "uuid").distinct().count()


def test_catalog_scan_of_one_partition(spark, sf0001, scratch):
    pings = tables.read_pings(spark, sf0001)
    hours = jobs.filed_hours(pings)[:2]
    source = os.path.join(scratch, "source")
    jobs.restrict_hours(pings, hours).write.partitionBy("day_id", "hour_id").parquet(source)
    table = f"p_{uuid.uuid4().hex[:8]}"
    jobs.ingest_all(spark, source, os.path.join(scratch, "table"), table, fmt="parquet")
    one = tables.read_catalog_pings(spark, table, *hours[0])
    assert one.count() == jobs.restrict_hours(pings, hours[:1]).count()
    assert {(r.day_id, r.hour_id) for r in one.select("day_id", "hour_id").distinct().collect()} == {hours[0]}
