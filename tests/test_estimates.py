"""Approximate and iterative queries against exact brute-force answers."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from visitflow.operators import forecast, sketches, stats
from visitflow.plans import areas, feed
from visitflow.plans.common import closed_intervals
from visitflow.sources import tables


def test_frequent_items_bounds(spark, sf0001):
    got = {r.msisdn: r.est_pings for r in feed.heavy_subscribers_approx(spark, sf0001).collect()}
    counts = tables.read_pings(spark, sf0001).where(F.col("msisdn").isNotNull()) \
        .groupBy("msisdn").count().toPandas().set_index("msisdn")["count"]
    n = counts.sum()
    for msisdn, c in counts.items():
        if c >= 0.01 * n:
            assert msisdn in got
    for msisdn, est in got.items():
        assert counts[msisdn] >= 0.009 * n
        assert abs(est - counts[msisdn]) <= 0.001 * n


def test_frequent_items_with_a_dominant_key(spark):
    # One key holds a third of the rows, many keys hold one row each.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)] + [("warm",)] * 150
    df = spark.createDataFrame(rows, "msisdn string").repartition(8)
    got = {r.msisdn: r.est_pings for r in sketches.frequent_items(df, "msisdn", 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * len(rows)


def test_distinct_estimates_within_bounds(spark, sf0001):
    est = {(r.day_id, r.area_id): r.visitors_est for r in areas.area_distinct_visitors_approx(spark, sf0001).collect()}
    exact = {(r.day_id, r.area_id): r.visitors for r in areas.area_daily_visitors(spark, sf0001).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantile_ranks_within_bounds(spark, sf0001):
    got = areas.area_dwell_quantiles_approx(spark, sf0001).collect()
    closed = closed_intervals(spark, sf0001).select("area_id", "stay_seconds").toPandas()
    for r in got:
        values = np.sort(closed[closed.area_id == r.area_id].stay_seconds.to_numpy())
        n = len(values)
        assert r.visits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            tol = max(1, 0.01 * n)
            assert lo <= hi and (lo - tol <= target <= hi + tol)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("a", 3), ("b", 4), ("b", 2), ("b", 10), ("b", 10)],
                               "k string, v long")
    got = {r.k: r.median for r in stats.exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 7.0}


def brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    p = np.zeros((n, n))
    for s, t, w in edges:
        p[idx[s], idx[t]] += w
    out = p.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * p[i] / out[i]
        nr = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    return {k: r[i] for k, i in idx.items()}


def test_area_flow_rank_sums_to_one(spark, sf0001):
    ranks = areas.area_flow_rank(spark, sf0001).toPandas()
    moves = areas.area_transitions(spark, sf0001).toPandas()
    assert set(ranks.area_id) == set(moves.from_area) | set(moves.to_area)
    assert abs(ranks["rank"].sum() - 1.0) < 1e-9


def test_forecast_is_the_mean_over_the_days_of_the_feed(spark):
    daily = spark.createDataFrame([("20260301", "A", 4), ("20260302", "A", 6), ("20260302", "B", 3), ("20260228", "A", 2)],
                                  "day_id string, area_id string, visitors long")
    days = daily.select("day_id")
    got = {tuple(r) for r in forecast.next_day_visitors(daily, days).collect()}
    assert got == {("A", "20260303", 4.0, 3, 6), ("B", "20260303", 1.0, 1, 3)}


def test_forecast_beats_repeating_the_last_day(spark, data_root):
    from visitflow.plans import areas
    daily = areas.area_daily_visitors(spark, os.path.join(data_root, "sf0.1")).select("day_id", "area_id", "visitors").toPandas()
    table = daily.pivot(index="area_id", columns="day_id", values="visitors").fillna(0)
    for day in table.columns[2:]:
        before = daily[daily.day_id < day]
        frame = spark.createDataFrame(before)
        made = forecast.next_day_visitors(frame, frame.select("day_id")).toPandas().set_index("area_id").visitors_forecast
        error = lambda guess: (guess.reindex(table.index).fillna(0) - table[day]).abs().mean()
        past = table[[c for c in table.columns if c < day]]
        assert error(made) <= error(past.mean(axis=1)) + 1e-9 and error(made) <= error(past.iloc[:, -1])


def test_top_k_matches_single_window(spark):
    from pyspark.sql import Window

    from visitflow.operators import ranking
    rows = [("d1" if i % 3 else "d2", f"m{i % 97}", i % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "day string, id string, n long").groupBy("day", "id").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("id").asc()]
    got = sorted(map(tuple, ranking.top_k_per_group(df, ["day"], order, 7, ["id"], buckets=5).collect()))
    w = Window.partitionBy("day").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 7")
    assert got == sorted(map(tuple, want.collect()))
