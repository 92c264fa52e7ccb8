"""Smoothed stays, frequent routes, peaks, returns, last known homes and stored summaries against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from visitflow.operators import crowds, parties, residence, routes, sketches, smoothing
from visitflow.plans import seasons
from visitflow.plans.common import season_intervals

TAGGED = "msisdn string, day_id string, enter_time long, area_id string"
VISITS = "msisdn string, day_id string, enter_time long, leave_time long, area_id string"


def plain_stays(points, switch_cost):
    """Tries every way to give the seconds of a day an area."""
    areas = {}
    for at, area in points:
        areas[at] = max(area, areas.get(at, ""))
    times = sorted(areas)
    own = [areas[t] for t in times]
    lasts = [b - a for a, b in zip(times, times[1:])] + [0]
    cost = lambda way: (sum(s for s, a, b in zip(lasts, own, way) if a != b) + switch_cost * sum(a != b for a, b in zip(way, way[1:])), way)
    way = min(map(cost, product(sorted(set(own)), repeat=len(own))))[1]
    stays, at = [], 0
    for area, rows in groupby(way):
        size = len(list(rows))
        if area != "0":
            stays.append((times[at], times[min(at + size, len(times) - 1)], area, sum(o != area for o in own[at:at + size])))
        at += size
    return stays


def test_smoothed_stays_are_the_cheapest(spark):
    rng = random.Random(21)
    days = {"example": [(0, "A"), (1000, "B"), (1100, "A"), (5000, "0")], "one": [(7, "B")], "out": [(1, "0"), (9, "0")]}
    for i in range(250):
        times = sorted(rng.choices(range(0, 12), k=rng.randint(1, 8)))
        days[f"s{i}"] = [(100 * t, rng.choice("0AB"[:rng.randint(2, 3)])) for t in times]
    rows = [(who, "20260301", at, area) for who, points in days.items() for at, area in points]
    rng.shuffle(rows)
    tagged = spark.createDataFrame([*rows, (None, "20260301", 1, "A"), ("s1", "20260302", None, "A")], TAGGED)
    got = defaultdict(list)
    for r in smoothing.smoothed_stays(tagged).collect():
        got[r.msisdn].append((r.enter_time, r.leave_time, r.area_id, r.rows_changed))
    assert got["example"] == [(0, 5000, "A", 2)]
    assert {who: sorted(stays) for who, stays in got.items()} == {who: s for who, points in days.items() if (s := plain_stays(points, 300))}
    assert smoothing.smoothed_stays(tagged.limit(0)).collect() == []


def plain_party_sizes(visits, apart):
    """Compares everyone with everyone."""
    days = defaultdict(set)
    for who, day, enter, leave, area in visits:
        days[day, who].add((area, enter, leave))
    party = {person: {person} for person in days}
    for one, other in combinations(days, 2):
        shared = {a for a, e, l in days[one] for b, f, m in days[other] if a == b and abs(e - f) <= apart and abs(l - m) <= apart}
        if one[0] == other[0] and len(shared) > 1 and party[one] is not party[other]:
            party[one] |= party[other]
            for person in party[other]:
                party[person] = party[one]
    found = defaultdict(lambda: (set(), set()))
    for person, stays in days.items():
        for area in {area for area, *_ in stays}:
            groups, people = found[area, len(party[person])]
            groups.add(min(party[person]))
            people.add(person)
    return {(*key, len(groups), len(people)) for key, (groups, people) in found.items()}


def test_party_sizes_match_comparing_everyone(spark):
    rng = random.Random(23)
    rows = []
    for day in ("20260301", "20260302"):
        for group in range(25):
            plan = [(rng.choice("ABCD"), rng.randrange(0, 6000), rng.randrange(0, 2000)) for _ in range(rng.randint(1, 4))]
            for i in range(rng.choice([1, 1, 2, 3, 6])):
                rows += [(f"s{group}-{i}", day, at + rng.choice([0, 150, 300, 301]), at + stay + 301 + rng.choice([0, 150, 300]), area)
                         for area, at, stay in plan]
    # Two areas shared exactly at the limit, and one second beyond it.
    rows += [(who, "20260303", at + by, at + 900 + by, area) for who, by in (("x", 0), ("y", 300), ("z", 601)) for area, at in (("A", 0), ("B", 5000))]
    visits = spark.createDataFrame([*rows, *rows[:9], (None, "20260301", 1, 2, "A"), ("n", "20260301", 1, 2, None)], VISITS)
    got = [tuple(r) for r in parties.party_sizes(visits).collect()]
    assert set(got) == plain_party_sizes(rows, 300) and len(got) == len(set(got))
    assert len({size for _, size, *_ in got}) > 4
    assert parties.party_sizes(visits.limit(0)).collect() == []


def test_neighbouring_cells_are_joined_without_a_broadcast(spark, monkeypatch):
    plans, stored = [], parties._stored
    monkeypatch.setattr(parties, "_stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    rows = [(who, "20260301", at, at + 900, area) for who in "xyz" for area, at in (("A", 0), ("B", 5000))]
    assert [r.party_size for r in parties.party_sizes(spark.createDataFrame(rows, VISITS)).collect()] == [3, 3]
    exploded = [plan for plan in plans if "block_0" in plan]
    assert exploded and not any("Broadcast" in plan for plan in exploded)


def test_parties_hold_every_visitor(spark, sf0001):
    got = Counter()
    for r in seasons.area_party_sizes(spark, sf0001).collect():
        got[r.area_id] += r.visitors
    closed = season_intervals(spark, sf0001).where("trip_flag = 1")
    assert got == Counter(r.area_id for r in closed.select("day_id", "msisdn", "area_id").distinct().collect())


def test_frequent_routes_match_plain_search(spark):
    rng = random.Random(22)
    rows, tours = [], []
    for i in range(60):
        areas = [rng.choice("ABC") for _ in range(rng.randint(1, 8))]
        rows += [(f"s{i % 30}", f"2026030{1 + i // 30}", 10 * at, 10 * at + 5, area) for at, area in enumerate(areas)]
        tours.append([area for area, _ in groupby(areas)])
    found = Counter()
    for tour in tours:
        ways = {()}
        for area in tour:
            ways |= {(*way, area) for way in ways}
        found.update(way for way in ways if len(way) > 1)
    got = routes.frequent_routes(routes.tours(spark.createDataFrame(rows, VISITS)), min_support=5, min_share=0.1).collect()
    assert {(r.route, r.n_areas, r.support, r.share) for r in got} == {(",".join(way), len(way), n, n / 60) for way, n in found.items() if n >= 6}
    assert len(got) == len({r.route for r in got}) > 20 and max(r.n_areas for r in got) > 3
    assert routes.frequent_routes(routes.tours(spark.createDataFrame([], VISITS))).collect() == []


def test_peak_presence_counts_people_second_by_second(spark):
    rng = random.Random(23)
    rows = [("a", "d", 0, 100, "X"), ("b", "d", 50, 80, "X"), ("c", "d", 80, 120, "X"), ("a", "e", 5, 5, "X")]
    for day in range(30):
        rows += [(rng.choice("abcd"), f"r{day}", at, at + rng.randint(0, 9), rng.choice("YZ")) for at in rng.choices(range(20), k=9)]
    want = set()
    for day, area in {(r[1], r[4]) for r in rows}:
        inside = {t: len({r[0] for r in rows if (r[1], r[4]) == (day, area) and r[2] <= t < r[3]}) for t in range(130)}
        if peak := max(inside.values()):
            start = min(t for t in inside if inside[t] == peak)
            want.add((day, area, peak, start, min(t for t in inside if t > start and inside[t] < peak)))
    got = set(map(tuple, crowds.peak_presence(spark.createDataFrame(rows, VISITS)).collect()))
    assert ("d", "X", 2, 50, 100) in got and got == want


def test_return_intervals_count_open_absences(spark):
    rows = [("a", day, 0, 1, "X") for day in ("20260301", "20260303", "20260303", "20269999")] + [("b", "20260305", 0, 1, "Y")]
    got = crowds.return_intervals(spark.createDataFrame(rows, VISITS), F.lit(date(2026, 3, 5))).collect()
    assert sorted(map(tuple, got)) == [("X", 0, 2, 0, 1.0), ("X", 2, 2, 1, 0.5), ("Y", 0, 1, 0, 1.0)]


def test_last_known_residence_skips_gaps_and_later_months(spark):
    visits = spark.createDataFrame([(who, day, "330101") for who in ("a", "b", "c") for day in ("20251130", "20260115", "20260115", "20260201")],
                                   "msisdn string, day_id string, county_code string")
    records = spark.createDataFrame([("202511", "a", "330101", "1"), ("202601", "a", "2", "440101009"), ("202601", "a", "2", "44"), ("202602", "b", "7", "7")],
                                    "month_id string, msisdn string, residence string, workplace string")
    got = sorted((r.msisdn, r.day_id, r.work_region_code, r.residence_month) for r in residence.visits_last_known(visits, records).collect())
    own = [("20251130", "0", None), ("20260115", "330101", "202511"), ("20260115", "330101", "202511"), ("20260201", "440101", "202601")]
    assert got == [("a", *row) for row in own] + [(who, row[0], "0", None) for who in "bc" for row in own]


def test_stored_summaries_merge_over_any_period(spark, sf0001, scratch):
    rows = [(f"s{i % 3000}", f"2026030{1 + i // 2000}", 0, 1, "X") for i in range(8000)] + [("s1", "bad", 0, 1, "X")]
    visits = spark.createDataFrame(rows, VISITS)
    sketches.store_daily_reach(visits, f"{scratch}/reach")
    days = visits.select("day_id").union(spark.createDataFrame([("20260306",), ("20260320",)], "day_id string"))
    got = {r.day_id: r.visitors_est for r in sketches.reach_of_spans(spark.read.parquet(f"{scratch}/reach"), days, 3).collect()}
    true = {"20260301": 2000, "20260302": 3000, "20260303": 3000, "20260304": 3000, "20260306": 2000}
    assert got.keys() == true.keys() and all(abs(got[d] / n - 1) < 0.05 for d, n in true.items())

    exact = Counter((r.day_id, r.msisdn) for r in spark.read.parquet(f"{sf0001}/season_pings.parquet").select("day_id", "msisdn").collect() if r.msisdn)
    total = Counter()
    for (day, _), n in exact.items():
        total[day] += n
    got = {(r.day_id, r.msisdn): r.est_pings for r in seasons.heavy_subscribers_from_hours(spark, sf0001, 0.1).collect()}
    assert got.keys() >= {key for key, n in exact.items() if n >= 0.1 * total[key[0]]}
    assert all(n == exact[key] >= 0.095 * total[key[0]] for key, n in got.items())


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
