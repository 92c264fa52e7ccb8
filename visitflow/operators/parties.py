"""Parties: people who go through scenic areas together.

Two people share a visit when both enter and leave an area at about the same
time, and are together on a day when they share visits in two areas. Comparing
all visitors of an area would take its square, so people are placed by two of
their visits at once, in cells half as wide as the allowed difference. All
people of a cell, and of cells that touch, are together and need one link each.
Exact times are compared only between cells one further apart, and only where
nothing else has joined them yet, so that a crowd takes little more work than
the same people spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.components import connected_components
from visitflow.session import new_work_dir

# Seconds by which companions may enter or leave apart.
APART = 300

# Cells are half as wide, and this many cells make the blocks in which neighbours are looked for.
_BLOCK = 4

_PLACE = ["day_id", "first_area", "second_area"]
_TIMES, _CELL, _NEXT = ([f"{name}_{i}" for i in range(4)] for name in ("time", "cell", "next"))
_BLOCKS = [f"block_{i}" for i in range(4)]


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "parties")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _apart(ones: list[str], others: list[str]) -> Column:
    return F.greatest(*(F.abs(F.col(a) - F.col(b)) for a, b in zip(ones, others, strict=True)))


def _companions(visits: DataFrame, apart: int) -> DataFrame:
    """Each ``person`` with companions, except the first of each party, and that first one as ``party``."""
    if apart < 1:
        raise ValueError("companions must be allowed to be a second apart")
    width = (apart + 1) // 2
    one = visits.select("day_id", "person", F.col("area_id").alias("first_area"),
                        F.col("enter_time").alias(_TIMES[0]), F.col("leave_time").alias(_TIMES[1]))
    other = visits.select("day_id", "person", F.col("area_id").alias("second_area"),
                          F.col("enter_time").alias(_TIMES[2]), F.col("leave_time").alias(_TIMES[3]))
    # One row for each two areas of a person's day.
    seen = _stored(one.join(other, ["day_id", "person"]).where("first_area < second_area")
                   .withColumns({cell: F.floor(F.col(time) / width) for cell, time in zip(_CELL, _TIMES, strict=True)}))
    cells = _stored(seen.groupBy(*_PLACE, *_CELL).agg(F.min("person").alias("head")))

    reach = cells.withColumnRenamed("head", "a")
    for cell, block in zip(_CELL, _BLOCKS, strict=True):
        ends = F.array(*(F.floor((F.col(cell) + by) / _BLOCK) for by in (-2, 2)))
        reach = reach.withColumn(block, F.explode(F.array_distinct(ends)))
    others = cells.select(*_PLACE, F.col("head").alias("b"), *(F.col(c).alias(n) for c, n in zip(_CELL, _NEXT, strict=True)),
                          *(F.floor(F.col(c) / _BLOCK).alias(block) for c, block in zip(_CELL, _BLOCKS, strict=True)))
    # Spark estimates exploded rows by the size of the file they come from and would broadcast them.
    near = _stored(reach.hint("merge").join(others, [*_PLACE, *_BLOCKS])
                   .where((_apart(_CELL, _NEXT) <= 2) & (F.struct(*_CELL) < F.struct(*_NEXT))).drop(*_BLOCKS))

    # People of one cell or of two that touch are together whatever their exact times.
    touching = near.where(_apart(_CELL, _NEXT) <= 1).select("a", "b")
    within = seen.join(cells, [*_PLACE, *_CELL]).select(F.col("person").alias("a"), F.col("head").alias("b"))
    joined = connected_components(within.union(touching))

    party = lambda end: joined.select(F.col("node").alias(end), F.col("component_id").alias(f"party_{end}"))
    unsure = (near.where(_apart(_CELL, _NEXT) == 2).join(party("a"), "a", "left").join(party("b"), "b", "left")
              .where(F.coalesce("party_a", "a") != F.coalesce("party_b", "b")))
    moments = seen.select(*_PLACE, *_CELL, *_TIMES).distinct()
    later = moments.toDF(*_PLACE, *_NEXT, *(f"later_{time}" for time in _TIMES))
    tested = (unsure.join(moments, [*_PLACE, *_CELL]).join(later, [*_PLACE, *_NEXT])
              .where(_apart(_TIMES, [f"later_{time}" for time in _TIMES]) <= apart).select("a", "b").distinct())
    return connected_components(joined.toDF("a", "b").union(tested)).toDF("person", "party")


def party_sizes(visits: DataFrame, apart: int = APART) -> DataFrame:
    """Per area and party size: the parties with a member there, and their members who were there.

    ``visits`` has ``day_id, msisdn, area_id, enter_time, leave_time``. A
    party is everyone linked on a day, directly or through others; anyone else
    is a party of one. The size counts all members, also those who were in
    other areas only. The same people on two days are two parties. Repeated
    visits count once, and visits without a day, subscriber or area don't count.
    """
    visits = _stored(visits.dropna(subset=["day_id", "msisdn", "area_id"])
                     .select("day_id", F.concat_ws(" ", "day_id", "msisdn").alias("person"), "area_id", "enter_time", "leave_time")
                     .distinct())
    members = _stored(visits.select("person").distinct().join(_companions(visits, apart), "person", "left")
                      .select("person", F.coalesce("party", "person").alias("party")))
    sizes = members.groupBy("party").agg(F.count("*").alias("party_size"))
    return (visits.select("area_id", "person").distinct().join(members, "person")
            .groupBy("area_id", "party").agg(F.count("*").alias("present"))
            .join(sizes, "party")
            .groupBy("area_id", "party_size").agg(F.count("*").alias("parties"), F.sum("present").alias("visitors")))
