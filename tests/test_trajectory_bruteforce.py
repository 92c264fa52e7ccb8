"""The trajectory passes against a direct Python reading of the rules.

Random subscriber-days with many same-second ties and repeated areas are run
through the Spark operators at several segment sizes; every answer must equal
the brute-force one, which sorts each group in memory and walks it.
"""

import random
from collections import defaultdict

import pytest

from visitflow.operators import trajectory


def brute_hourly(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[5], r[6])].append(r)
    out = []
    for key, g in groups.items():
        g.sort(key=lambda r: (r[1], r[2], r[3], r[4] is not None, r[4] or ""))
        for i, r in enumerate(g):
            if i == 0 or (r[1] != g[i - 1][1] and r[3] != g[i - 1][3]):
                out.append((r[0], r[1], r[3], r[2], r[4], r[5], "area", r[6]))
    return out


def brute_daily(changes):
    groups = defaultdict(list)
    for c in changes:
        groups[(c[0], c[5])].append(c)
    out = []
    for (msisdn, day), g in groups.items():
        g.sort(key=lambda c: (c[1], c[7], c[3], c[2], c[4] is not None, c[4] or ""))
        kept = [c for i, c in enumerate(g) if i == 0 or (c[1] != g[i - 1][1] and c[2] != g[i - 1][2])]
        start = None
        for i, c in enumerate(kept):
            prev = kept[i - 1][2] if i > 0 else None
            nxt = kept[i + 1] if i + 1 < len(kept) else None
            if prev is None or prev != c[2]:
                start = c[1]
            if c[2] == "0":
                continue
            if nxt is not None and nxt[2] != c[2]:
                out.append((msisdn, day, start, nxt[1], nxt[1] - start, c[3], c[2], 1, c[4]))
            elif prev == c[2] and nxt is None:
                out.append((msisdn, day, start, start, 0, c[3], c[2], 2, c[4]))
            elif prev == c[2] and nxt is not None and nxt[2] == c[2]:
                out.append((msisdn, day, start, start, 0, c[3], "0", 2, c[4]))
    return out


def random_pings(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        msisdn = rnd.choice(["u1", "u2", "u3", "heavy", "heavy", "heavy"])
        hour = rnd.choice(["00", "01", "02"])
        t = 1_000_000 + rnd.randint(0, 3 * 3600) // rnd.choice([1, 60, 600])
        rows.append((msisdn, t, rnd.choice(["110101", "110102"]), rnd.choice(["A", "B", "0", "C"]),
                     rnd.choice(["110000", None]), "20240101", hour))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_passes_match_brute_force(spark, seed):
    rows = random_pings(seed)
    df = spark.createDataFrame(rows, "msisdn string, enter_time long, county_code string, area_id string, "
                                     "prov_code string, day_id string, hour_id string")
    expected_hourly = sorted(brute_hourly(rows), key=str)
    changes = trajectory.hourly_change_points(df)
    assert sorted((tuple(r) for r in changes.collect()), key=str) == expected_hourly
    visits = trajectory.daily_visit_intervals(changes)
    assert sorted((tuple(r) for r in visits.collect()), key=str) == sorted(brute_daily(expected_hourly), key=str)


def test_many_pings_of_one_subscriber_reach_the_shuffle_as_seconds(spark):
    rows = random_pings(4, 300) + [("heavy", 1_000_000 + i % 50, "110101", "ABC"[i * i % 3], None, "20240101", "00") for i in range(6000)]
    df = spark.createDataFrame(rows, "msisdn string, enter_time long, county_code string, area_id string, "
                                     "prov_code string, day_id string, hour_id string").coalesce(1)
    seconds = trajectory.ping_seconds(df)
    assert seconds.count() == len({(r[0], r[1], r[6]) for r in rows})
    expected = sorted(brute_hourly(rows), key=str)
    assert sorted((tuple(r) for r in trajectory.hourly_change_points(df).collect()), key=str) == expected


def test_the_hourly_pass_moves_pings_once(spark):
    df = spark.createDataFrame(random_pings(5), "msisdn string, enter_time long, county_code string, area_id string, "
                                                "prov_code string, day_id string, hour_id string")
    plan = trajectory.hourly_change_points(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:
    given = None


if given is not None:
    ping = st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 40), st.sampled_from(["110101", "110102"]),
                     st.sampled_from(["A", "B", "0"]), st.sampled_from(["110000", None]),
                     st.sampled_from(["00", "01"]))

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows=st.lists(ping, min_size=1, max_size=30))
    def test_generated_trajectories_match_brute_force(spark, rows):
        data = [(m, 1_000_000 + t, c, a, p, "20240101", h) for m, t, c, a, p, h in rows]
        df = spark.createDataFrame(data, "msisdn string, enter_time long, county_code string, area_id string, "
                                         "prov_code string, day_id string, hour_id string")
        hourly = sorted(brute_hourly(data), key=str)
        changes = trajectory.hourly_change_points(df)
        assert sorted((tuple(r) for r in changes.collect()), key=str) == hourly
        visits = trajectory.daily_visit_intervals(changes)
        assert sorted((tuple(r) for r in visits.collect()), key=str) == sorted(brute_daily(hourly), key=str)
