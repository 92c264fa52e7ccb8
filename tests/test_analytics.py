"""Analytics over pings, visits and trip changes against plain Python on the smallest scale."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from visitflow.operators import keyed
from visitflow.plans import areas, common, daily, feed, residence, storage, trips
from visitflow.sources import tables

DAY, OFFSET = 86_400, 8 * 3600


def test_heavy_subscribers_by_hour(spark, sf0001):
    pings = tables.read_pings(spark, sf0001).dropna(subset=["msisdn"]).toPandas()
    skip = {r.msisdn for r in tables.read_skip_subscribers(spark, sf0001).collect()}
    by_day = Counter(zip(pings.day_id, pings.msisdn))
    want = set()
    for (day, hour), rows in pings.groupby(["day_id", "hour_id"]):
        best = sorted(Counter(rows.msisdn).items(), key=lambda x: (-x[1], x[0]))[:20]
        want |= {(day, hour, i, m, n, n / len(rows), by_day[day, m], m in skip) for i, (m, n) in enumerate(best, 1)}
    assert {tuple(r) for r in feed.heavy_subscribers_by_hour(spark, sf0001).collect()} == want


def test_trajectory_points_are_the_change_points(spark, sf0001):
    columns = ["msisdn", "day_id", "enter_time", "area_id", "county_code", "hour_id"]
    points = daily.trajectory_points(spark, sf0001)
    assert points.columns == [*columns[:2], "position", *columns[2:]]
    changes = common.hourly_changes(spark, sf0001)
    assert Counter(map(tuple, points.select(columns).collect())) == Counter(map(tuple, changes.select(columns).collect()))
    assert points.select("msisdn", "day_id", "position").distinct().count() == points.count()


def test_home_work_snapshot(spark, sf0001):
    hours = defaultdict(set)
    for r in common.valid_pings(spark, sf0001).collect():
        part = "workplace" if "08" <= r.hour_id <= "19" else "residence"
        hours[r.day_id[:6], r.msisdn, part, r.county_code].add((r.day_id, r.hour_id))
    best = defaultdict(lambda: (0, "0"))
    for (month, msisdn, part, county), own in sorted(hours.items(), reverse=True):
        best[month, msisdn, part] = min(best[month, msisdn, part], (-len(own), county))
    want = {(m, s, best[m, s, "residence"][1], best[m, s, "workplace"][1]) for m, s, _, _ in hours}
    assert {tuple(r) for r in residence.home_work_snapshot(spark, sf0001).collect()} == want


def test_overnight_stays(spark, sf0001):
    seconds = defaultdict(dict)
    for r in common.tagged_pings(spark, sf0001).collect():
        seconds[r.msisdn][r.enter_time] = max(r.area_id, seconds[r.msisdn].get(r.enter_time, ""))
    guests = defaultdict(set)
    for msisdn, own in seconds.items():
        times = sorted(own)
        for one, other in zip(times, times[1:]):
            if own[one] == own[other] != "0":
                for night in range((one + OFFSET) // DAY, (other + OFFSET) // DAY):
                    guests[night, own[one]].add(msisdn)
    got = {(r.area_id, r.guests) for r in areas.overnight_stays(spark, sf0001).collect()}
    assert got == {(area, len(who)) for (_, area), who in guests.items()} != set()


def test_overnight_stay_names_the_day_that_ends(spark, monkeypatch):
    rows = [("u", 1772370000, "A"), ("u", 1772413200, "A"), ("v", 1772370000, "A"), ("v", 1772377200, "0"), ("v", 1772413200, "A")]
    tagged = spark.createDataFrame(rows, "msisdn string, enter_time long, area_id string")
    monkeypatch.setattr(areas, "tagged_pings", lambda *_: tagged)
    assert [tuple(r) for r in areas.overnight_stays(spark, "").collect()] == [("20260301", "A", 1)]


def test_area_covisits(spark, sf0001):
    visitors = defaultdict(set)
    for r in common.closed_intervals(spark, sf0001).collect():
        visitors[r.area_id].add(r.msisdn)
    people = len(set().union(*visitors.values()))
    want = {(a, b, len(both), len(visitors[a]), len(visitors[b]), len(both) * people / (len(visitors[a]) * len(visitors[b])))
            for a, b in combinations(sorted(visitors), 2) if (both := visitors[a] & visitors[b])}
    assert {tuple(r) for r in areas.area_covisits(spark, sf0001).collect()} == want


def test_change_feed_rebuilds_every_snapshot(spark, sf0001):
    changes = tables.read_trip_changes(spark, sf0001)
    feed_rows = sorted(trips.trip_change_feed(spark, sf0001).collect(), key=lambda r: r.batch_seq)
    table = {}
    for batch in range(1, 13):
        for r in (r for r in feed_rows if r.batch_seq == batch):
            row = tuple(r)[2:]
            assert (r.op == "insert") == ((r.city, r.uuid) not in table) and table.get((r.city, r.uuid)) != row
            table[r.city, r.uuid] = row
        if batch in (1, 6, 12):
            assert set(table.values()) == {tuple(r) for r in keyed.snapshot_after_batch(changes, batch).collect()}


def test_malformed_hourly_lines_are_stored(spark, sf0001):
    lines = [tuple(r) for r in tables.read_table(spark, sf0001, "area_change_lines").select("line", "day_id", "area_type", "hour_id").collect()]
    good = lambda line: line.count(",") == 4 and re.fullmatch("[0-9]+", line.split(",")[1], re.A)
    got = storage.hourly_rejected_lines(spark, sf0001)
    assert Counter(map(tuple, got.collect())) == Counter(x for x in lines if not good(x[0]))
