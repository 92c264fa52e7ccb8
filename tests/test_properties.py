"""Properties of the trajectory passes on the smallest scale."""

from pyspark.sql import functions as F

from visitflow.operators import lookup, trajectory, validate
from visitflow.plans import jobs
from visitflow.plans.common import hourly_changes, visit_intervals
from visitflow.sources import tables


def test_change_points_have_distinct_times_per_group(spark, sf0001):
    changes = hourly_changes(spark, sf0001)
    dup = changes.groupBy("msisdn", "day_id", "hour_id", "enter_time").count().where("count > 1")
    assert dup.count() == 0


def test_dwell_by_flag_and_no_overlap(spark, sf0001):
    iv = visit_intervals(spark, sf0001).toPandas()
    closed = iv[iv.trip_flag == 1]
    assert (closed.stay_seconds > 0).all()
    assert (iv[iv.trip_flag == 2].stay_seconds == 0).all()
    for _, g in closed.sort_values("enter_time").groupby(["msisdn", "day_id"]):
        starts, ends = g.enter_time.to_numpy(), g.leave_time.to_numpy()
        assert (starts[1:] >= ends[:-1]).all()


def test_single_day_runs_add_up_to_the_whole(spark, sf0001):
    whole = sorted(map(tuple, visit_intervals(spark, sf0001).collect()), key=str)
    days = jobs.filed_days(tables.read_pings(spark, sf0001))
    parts = []
    for day in days:
        parts += list(map(tuple, visit_intervals(spark, sf0001, day_id=day).collect()))
    assert sorted(parts, key=str) == whole


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    pings = tables.read_pings(spark, sf0001)
    skip = tables.read_skip_subscribers(spark, sf0001)
    table = lookup.cell_area_lookup(tables.read_cell_area_lines(spark, sf0001))

    def run(df):
        tagged = lookup.tag_areas(validate.validate_pings(df, skip), table)
        return sorted(map(tuple, trajectory.daily_visit_intervals(
            trajectory.hourly_change_points(tagged)).collect()), key=str)

    shuffled = pings.withColumn("_r", F.rand(17)).orderBy("_r").drop("_r").repartition(7)
    assert run(pings) == run(shuffled)
