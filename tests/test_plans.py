"""Physical plan checks: pushdown, broadcast lookups, no Python in the hot path, few shuffles."""

import re

from visitflow.plans import common, storage
from visitflow.plans.common import hourly_changes, visit_intervals


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_and_columns_reach_the_scan(spark, sf0001):
    df = common.tagged_pings(spark, sf0001, "20260228", "12")
    plan = plan_text(df)
    assert "PushedFilters" in plan and "day_id" in plan.split("PushedFilters")[1][:400]
    assert "BroadcastHashJoin" in plan


def test_core_passes_stay_in_the_jvm(spark, sf0001):
    for df in (hourly_changes(spark, sf0001), visit_intervals(spark, sf0001)):
        plan = plan_text(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_default_period_has_data(spark, sf0001):
    from pyspark.sql import functions as F

    from visitflow.sources import tables
    pings = tables.read_pings(spark, sf0001, storage.DEFAULT_PERIOD[:8], storage.DEFAULT_PERIOD[8:])
    assert pings.count() > 0
    assert tables.read_pings(spark, sf0001).where(F.col("day_id") == storage.DEFAULT_DAY).count() > 0
