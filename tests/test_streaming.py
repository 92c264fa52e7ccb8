"""Streams over files that arrive late and out of order, stopped and restarted, end like a batch run."""

import os
from visitflow.plans import jobs

DAY = 1772294400    # 2026-03-01 00:00 at UTC+8


def ping(who, hour, second, cell, filed):
    return (who, "330101", str((DAY + 3600 * hour + second) * 1000), cell, "330000", "20260301", f"{filed:02}")


def arrive(spark, folder, name, rows, ddl, age):
    """One file of the stream, ``age`` seconds old."""
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    for n, part in enumerate(p for p in os.listdir(f"{folder}-{name}") if p.endswith(".parquet")):
        os.link(f"{folder}-{name}/{part}", f"{folder}/{name}-{n}.parquet")
        now = os.stat(f"{folder}/{name}-{n}.parquet").st_mtime
        os.utime(f"{folder}/{name}-{n}.parquet", (now - age, now - age))


def test_sparse_hours_get_all_their_files(spark, scratch):
    row = ("p", 1, "A", "330101", None, "20260301", "area", "08")
    points = spark.createDataFrame([row] * 3, "msisdn string, enter_time long, area_id string, county_code string, prov_code string, day_id string, area_type string, hour_id string")
    for mode in ("error", "overwrite"):
        jobs.write_hourly(spark, points, [("20260301", "08"), ("20260301", "09")], scratch, None, mode=mode)
        for hour in ("08", "09"):
            files = os.listdir(f"{scratch}/day_id=20260301/area_type=area/hour_id={hour}")
            assert sum(n.startswith("part-") and n.endswith(".txt") for n in files) == 8
        assert list(map(tuple, jobs.read_hourly_table(spark, scratch)[0].collect())) == [row] * 3
