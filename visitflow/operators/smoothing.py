"""Stays without handover noise: brief flips to other cells are given to the area around them.

A subscriber's day is a row of pings, each lasting until the next. Every ping
is given one of the areas of the day so that the seconds given to another area
than the ping's own, plus a fixed cost for each change of area, are least. That
is a shortest path, solved backwards over the day. Of equally cheap paths the
one with the smaller area at the first difference counts.

Spark reduces pings to runs of one area before the path is searched, as no
best path changes within a run except at equal cost. A run lowers the cost of
its own area only, and no area costs more than the cheapest one plus a change.
So each run takes constant time, however many areas a day has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.lookup import OUTSIDE

# Seconds that a change of area costs.
SWITCH_COST = 300
STAYS_DDL = "msisdn string, day_id string, enter_time long, leave_time long, area_id string, rows_changed long"
_OUT_ROWS = 10_000


def area_runs(tagged: DataFrame) -> DataFrame:
    """Unbroken runs of pings in one area: ``msisdn, day_id, enter_time, leave_time, area_id, seconds``.

    Of the pings of one second only that with the largest area counts.
    ``seconds`` counts the seconds with a ping. Days wholly outside are left out.
    """
    day = Window.partitionBy("msisdn", "day_id")
    ordered = day.orderBy("enter_time")
    pings = (tagged.dropna(subset=["msisdn", "day_id", "enter_time"]).groupBy("msisdn", "day_id", "enter_time").agg(F.max("area_id").alias("area_id"))
             .withColumns({"starts": F.coalesce(F.lag("area_id").over(ordered) != F.col("area_id"), F.lit(True)),
                           "visits": F.max(F.col("area_id") != OUTSIDE).over(day), "last": F.max("enter_time").over(day)})
             .where("visits").withColumn("run", F.count_if("starts").over(ordered)))
    runs = pings.groupBy("msisdn", "day_id", "run").agg(
        F.min("enter_time").alias("enter_time"), F.max("last").alias("last"), F.first("area_id").alias("area_id"), F.count("*").alias("seconds"))
    leave = F.coalesce(F.lead("enter_time").over(ordered), "last")
    return runs.select("msisdn", "day_id", "enter_time", leave.alias("leave_time"), "area_id", "seconds")


def cheapest_areas(areas: Sequence[str], lengths: Sequence[int], switch_cost: int) -> list[str]:
    """The area given to each run of a day."""
    # Cost of the rest of the day for each area given to the next run, less what all areas pay.
    costs = dict.fromkeys(areas, 0)
    least, best = 0, min(areas)
    known = []
    for area, length in zip(reversed(areas), reversed(lengths)):
        ceiling = least + switch_cost
        before = costs[area]
        costs[area] = own = min(before, ceiling) - length
        if own < least or own == least and area < best:
            least, best = own, area
        known.append((area, before, ceiling, least, best))
    given = [best]
    for place, (area, before, ceiling, least, best) in enumerate(reversed(known)):
        if place:
            stay = costs[given[-1]] if given[-1] == area else min(costs[given[-1]], ceiling)
            change = least + switch_cost
            given.append(given[-1] if stay < change or stay == change and given[-1] < best else best)
        costs[area] = before    # from here on the run lies behind
    return given


def smoothed_stays(tagged: DataFrame, switch_cost: int = SWITCH_COST) -> DataFrame:
    """Stays in scenic areas: ``msisdn, day_id, enter_time, leave_time, area_id, rows_changed``.

    ``tagged`` has ``msisdn, day_id, enter_time, area_id``; rows with a null
    subscriber, day or time are left out. ``rows_changed`` counts the seconds
    of a stay whose pings were elsewhere.
    """
    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple] = []
        for (msisdn, day), runs in groupby(rows, key=lambda row: row[:2]):
            runs = list(runs)
            given = cheapest_areas([run[4] for run in runs], [run[3] - run[2] for run in runs], switch_cost)
            for area, stay in groupby(zip(given, runs), key=lambda pair: pair[0]):
                own = [run for _, run in stay]
                if area != OUTSIDE:
                    out.append((msisdn, day, own[0][2], own[-1][3], area, sum(run[5] for run in own if run[4] != area)))
            if len(out) >= _OUT_ROWS:
                yield _batch(out)
                out = []
        yield _batch(out)

    return area_runs(tagged).sortWithinPartitions("msisdn", "day_id", "enter_time").mapInArrow(smooth, STAYS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      names=["msisdn", "day_id", "enter_time", "leave_time", "area_id", "rows_changed"])
