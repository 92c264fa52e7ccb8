"""Hand-derived cases for validation, lookup, change points, visits and work regions."""

import pytest
from pyspark.sql import functions as F

from visitflow.operators import documents, keyed, lookup, residence, trajectory, validate

BASE = 1704067200


def tagged_rows(spark, rows, hours=None):
    """One subscriber's pings: (time offset, area) with increasing counties (and hours)."""
    data = []
    for i, (t, area) in enumerate(rows):
        hour = hours[i] if hours else "00"
        data.append(("u1", BASE + t, f"{110101 + i}", "C10001", "110000", area, "20240101", hour))
    return spark.createDataFrame(
        data, "msisdn string, enter_time long, county_code string, cell_key string, prov_code string, "
              "area_id string, day_id string, hour_id string")


def parse(case):
    out = []
    for tok in case.split():
        t, a = int(tok[:-1]), tok[-1]
        out.append((t, "0" if a == "o" else a))
    return out


@pytest.mark.parametrize("case,kept", [
    ("100A 200A 300B", "100A 300B"),
    ("100A 100B 200B", "100A"),
    ("100A 100B 200A", "100A 200A"),
    ("100o 200o 300A 400o", "100o 300A 400o"),
    ("100A", "100A"),
])
def test_hourly_change_points(spark, case, kept):
    got = trajectory.hourly_change_points(tagged_rows(spark, parse(case)))
    rows = sorted((r.enter_time - BASE, r.area_id) for r in got.collect())
    assert rows == parse(kept)


VISIT_CASES = [
    ("100A 200o", [(100, 200, "A", 1, 1)]),
    ("100A", []),
    ("100o 200A", []),
    ("100A 200B 300o", [(100, 200, "A", 1, 1), (200, 300, "B", 1, 2)]),
    ("100A 200A 300o", [(100, 300, "A", 1, 1)]),
    ("100A 200o 300A 400o", [(100, 200, "A", 1, 1), (300, 400, "A", 1, 3)]),
    ("100A 200A", []),
    ("100A 100B 200A", [(100, 100, "A", 2, 3)]),
    ("100A 100B 200A 300o", [(100, 300, "A", 1, 3)]),
    ("100A 100B 200A 200B 300A 400o", [(100, 100, "0", 2, 3), (100, 400, "A", 1, 5)]),
    ("100A 100B 200B 300o", [(100, 300, "A", 1, 1)]),
]


@pytest.mark.parametrize("case,expected", VISIT_CASES)
def test_daily_visits_cases(spark, case, expected):
    rows = parse(case)
    # Each row filed under its own hour keeps every row through the hourly pass.
    hours = [f"{i:02d}" for i in range(len(rows))]
    changes = tagged_rows(spark, rows, hours).withColumn("area_type", F.lit("area"))
    got = trajectory.daily_visit_intervals(changes).collect()
    counties = {f"{110101 + i}": i + 1 for i in range(len(rows))}
    result = sorted((r.enter_time - BASE, r.leave_time - BASE, r.area_id, r.trip_flag, counties[r.county_code])
                    for r in got)
    assert result == sorted(expected)
    for r in got:
        assert r.stay_seconds == r.leave_time - r.enter_time


def ping_frame(spark, rows):
    return spark.createDataFrame(
        rows, "msisdn string, county_code string, occur_time string, cell_key string, prov_code string, "
              "day_id string, hour_id string")


GOOD = ("u1", "110101", "1704067200123", "C10001", "110000", "20240101", "00")


def with_field(**changes):
    names = ["msisdn", "county_code", "occur_time", "cell_key", "prov_code", "day_id", "hour_id"]
    row = dict(zip(names, GOOD))
    row.update(changes)
    return tuple(row[n] for n in names)


@pytest.mark.parametrize("row,kept,reason", [
    (with_field(), True, None),
    (with_field(occur_time="1704067200"), True, None),
    (with_field(occur_time="1704067200xyz"), True, None),
    (with_field(occur_time="170406720"), False, "bad_time"),
    (with_field(occur_time="2024-01-01 00:00:00"), False, "bad_time"),
    (with_field(occur_time=None), False, "bad_time"),
    (with_field(county_code="11010"), False, "bad_county"),
    (with_field(county_code="1101011"), False, "bad_county"),
    (with_field(county_code="11010x"), False, "bad_county"),
    (with_field(county_code="110101\n"), False, "bad_county"),
    (with_field(county_code="１１０１０１"), False, "bad_county"),
    (with_field(county_code=None), False, "bad_county"),
    (with_field(cell_key="C100"), False, "bad_cell"),
    (with_field(cell_key=None), False, "bad_cell"),
    (with_field(cell_key="C1000"), True, None),
    (with_field(cell_key="  C1 "), True, None),
    (with_field(msisdn="u7"), False, "denylisted"),
    (with_field(msisdn=None), False, "null_msisdn"),
])
def test_validation(spark, row, kept, reason):
    skip = spark.createDataFrame([("u7",)], "msisdn string")
    pings = ping_frame(spark, [row])
    valid = validate.validate_pings(pings, skip).collect()
    assert (len(valid) == 1) == kept
    if kept:
        assert valid[0].enter_time == 1704067200
    rejected = validate.quarantine_pings(pings, skip).collect()
    assert [r.reason for r in rejected] == ([] if kept else [reason])


def test_handset_numbers(spark):
    ids = [p.ljust(11, "0") for p in ("12", "10", "1410", "1441", "2")] + ["+8612000000000", "1200000000000"]
    rows = [with_field(msisdn=i) for i in ids]
    skip = spark.createDataFrame([], "msisdn string")
    kept = validate.handset_pings(validate.validate_pings(ping_frame(spark, rows), skip)).collect()
    assert [r.msisdn for r in kept] == ["12000000000"]


def config(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq long, line string")


def test_cell_lookup_last_line_wins_and_tagging(spark):
    lines = config(spark, ["A,x,110100,C10001", "B,x,110200,C10001", "abc", "abcd", " N,x,11,C2 \r",
                           "None,x,110100,C30003"])
    table = lookup.cell_area_lookup(lines)
    rows = {(r.prov_prefix, r.cell_key): (r.area_id, r.seq) for r in table.collect()}
    assert rows[("11", "C10001")] == ("B", 1)
    assert rows[("11", "C2")] == ("N", 4)
    rejects = {r.seq: r.reason for r in lookup.config_rejects(lines).collect()}
    assert rejects == {2: "short", 3: "fields"}
    conflicts = lookup.config_conflicts(lines).collect()
    assert [(c.cell_key, c.n_lines, c.n_areas, c.area_id) for c in conflicts] == [("C10001", 2, 2, "B")]
    pings = spark.createDataFrame(
        [("u1", 1, "110101", "C10001", "110000"), ("u1", 2, "110101", "C10001", "120000"),
         ("u1", 3, "110101", "C10001", None), ("u1", 4, "110101", "C30003", "110000")],
        "msisdn string, enter_time long, county_code string, cell_key string, prov_code string") \
        .withColumns({"day_id": F.lit("d"), "hour_id": F.lit("h")})
    tagged = {r.enter_time: (r.area_id, r.prov_code) for r in lookup.tag_areas(pings, table).collect()}
    assert tagged == {1: ("B", "110000"), 2: ("0", "120000"), 3: ("0", None), 4: ("0", "110000")}


@pytest.mark.parametrize("lines,expected", [
    (["u1,110101,120102"], ["110101"]),
    (["u1,130103,120102;110101"], ["110101"]),
    (["u1,130103,120102001"], ["120102"]),
    ([], ["0"]),
    (["u1,110101"], ["0"]),
    (["u1,130103,"], [""]),
    (["u1,110101,120102", "u1,130103,120102001"], ["110101", "120102"]),
    (["  u1,130103,120102001 \r"], ["120102"]),
])
def test_work_region(spark, lines, expected):
    visits = spark.createDataFrame(
        [("u1", "20240101", 100, 200, 100, "110101", "A", 1, "110000")],
        "msisdn string, day_id string, enter_time long, leave_time long, stay_seconds long, "
        "county_code string, area_id string, trip_flag int, prov_code string")
    res = spark.createDataFrame([("202601", ln) for ln in lines], "month_id string, line string")
    got = residence.daily_visits(visits, residence.parse_residence(res), "202601").collect()
    assert sorted(r.work_region_code for r in got) == sorted(expected)


def test_residence_parse_short_lines(spark):
    res = spark.createDataFrame([("m", "u1,110101"), ("m", "u1,130103,"), ("m", "u1,a,b,c")],
                                "month_id string, line string")
    got = [(r.msisdn, r.residence, r.workplace) for r in residence.parse_residence(res).collect()]
    assert got == [("u1", "0", "0"), ("u1", "130103", ""), ("u1", "a", "b")]


def test_residence_month_policies(spark):
    days = spark.createDataFrame([("20240710",), ("20240717",), ("20240101",)], "day_id string")
    res = spark.createDataFrame([("202405", "x")], "month_id string, line string")
    got = {(r.day_id, r.policy): (r.month_id, r.available)
           for r in residence.residence_month_policy(days, res, "202601").collect()}
    assert got[("20240710", "lag_45_days")] == ("202405", True)
    assert got[("20240710", "previous_month")] == ("202406", False)
    assert got[("20240717", "lag_45_days")] == ("202406", False)
    assert got[("20240101", "lag_45_days")] == ("202311", False)
    assert got[("20240101", "previous_month")] == ("202312", False)
    assert got[("20240101", "fixed")] == ("202601", False)


TRIP_DDL = "ts long, uuid string, rider string, driver string, fare double, city string, batch_seq int"


def test_trip_upsert_rules(spark):
    changes = spark.createDataFrame([
        (10, "k1", "r", "d", 30.0, "sf", 1),
        (11, "k1", "r", "d", 15.0, "sf", 2),
        (9, "k1", "r", "d", 99.0, "sf", 3),
        (10, "k1", "r", "d", 40.0, "ny", 1),
        (10, "k1", "r", "d", 45.0, "ny", 2),
        (5, "k2", None, "d", None, "sf", 1),
        (5, "k2", "a", "d", 1.0, "sf", 1),
        (5, "k2", "a", "d", 1.0, "sf", 1),
        (7, "k3", "r", "d", 19.1, "SF", 1),
    ], TRIP_DDL)
    current = {(r.city, r.uuid): (r.ts, r.fare) for r in keyed.resolve_latest(changes).collect()}
    assert current == {("sf", "k1"): (11, 15.0), ("ny", "k1"): (10, 45.0), ("sf", "k2"): (5, 1.0),
                       ("SF", "k3"): (7, 19.1)}
    above = {(r.city, r.uuid) for r in keyed.fare_filter(keyed.resolve_latest(changes)).collect()}
    assert above == {("ny", "k1")}
    lost = sorted((r.city, r.uuid, r.ts, r.batch_seq, r.reason) for r in keyed.superseded_changes(changes).collect())
    assert lost == [("ny", "k1", 10, 1, "earlier_batch"), ("sf", "k1", 9, 3, "older_version"),
                    ("sf", "k1", 10, 1, "older_version"), ("sf", "k2", 5, 1, "tie"), ("sf", "k2", 5, 1, "tie")]
    assert keyed.superseded_changes(changes).count() == changes.count() - keyed.resolve_latest(changes).count()
    hist = {(r.city, r.uuid): (r.n_changes, r.n_versions, r.n_batches, r.late_changes)
            for r in keyed.key_history(changes).collect()}
    assert hist[("sf", "k1")] == (3, 3, 3, 1)
    once = keyed.merge_batch(changes.limit(0), changes)
    twice = keyed.merge_batch(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_document_insert(spark):
    stored = spark.createDataFrame([(1, "p", "n", "i")], "_id long, platform string, name string, introduce string")
    # Made-up profile rows for the test.
    batch = spark.createDataFrame([(1, "q", "m", "j", 1), (2, "a ", " b", None, 2), (2, "c", "d", "e", 3)],
                                  "_id long, platform string, name string, introduce string, batch_pos long")
    new = [tuple(r) for r in documents.new_documents(stored, batch).collect()]
    assert new == [(2, "a ", " b", None, 2)]
    refused = sorted((r._id, r.batch_pos, r.reason) for r in documents.refused_documents(stored, batch).collect())
    assert refused == [(1, 1, "exists"), (2, 3, "repeated")]
