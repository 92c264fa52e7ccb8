"""Keyed tables with a version column: latest-version upserts resolved by aggregation.

A trip change has record key ``uuid``, version ``ts`` and partition ``city``;
keys are scoped to their partition value. Of the changes of one key, the
largest ``ts`` wins, then the largest ``batch_seq``, then the largest
(rider, driver, fare) with nulls lowest. Exact repeated rows count once. An
older version arriving in a later batch never replaces a newer one, so
merging the same batch twice changes nothing.

Every rule is a ``max`` over a struct, a plain aggregate that combines
map-side, so a key holding many changes is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("city", "uuid")
TRIP_COLUMNS = ("ts", "uuid", "rider", "driver", "fare", "city")
CHANGE_COLUMNS = TRIP_COLUMNS + ("batch_seq",)
CHANGE_COLUMNS_DDL = ("ts BIGINT, uuid STRING, rider STRING, driver STRING, fare DOUBLE, city STRING, "
                      "batch_seq INT")


def _version(df: DataFrame, with_batch: bool = True) -> F.Column:
    fields = [F.col("ts")]
    if with_batch:
        fields.append(F.col("batch_seq"))
    fields += [F.col("rider"), F.col("driver"), F.col("fare")]
    return F.struct(*fields)


def resolve_latest(changes: DataFrame) -> DataFrame:
    """One row per (city, uuid): the winning change, ``ts, uuid, rider, driver, fare, city``."""
    has_batch = "batch_seq" in changes.columns
    win = changes.groupBy(*KEY).agg(F.max(_version(changes, has_batch)).alias("_w"))
    return win.select(F.col("_w.ts").alias("ts"), "uuid", F.col("_w.rider").alias("rider"),
                      F.col("_w.driver").alias("driver"), F.col("_w.fare").cast("double").alias("fare"),
                      "city")


def snapshot_after_batch(changes: DataFrame, batch: int) -> DataFrame:
    """The table as it stood right after batch ``batch`` was merged."""
    return resolve_latest(changes.where(F.col("batch_seq") <= F.lit(batch)))


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of changes into a resolved table.

    ``current`` rows carry their ``batch_seq`` (the batch that delivered
    them); the result does too, so later merges keep the tie rules.
    """
    cols = list(CHANGE_COLUMNS)
    both = current.select(*cols).unionByName(batch.select(*cols))
    win = both.groupBy(*KEY).agg(F.max(_version(both)).alias("_w"))
    return win.select(F.col("_w.ts").alias("ts"), "uuid", F.col("_w.rider").alias("rider"),
                      F.col("_w.driver").alias("driver"), F.col("_w.fare").alias("fare"), "city",
                      F.col("_w.batch_seq").alias("batch_seq"))


def superseded_changes(changes: DataFrame) -> DataFrame:
    """Changes that lost the merge, with the reason.

    ``older_version``: lower ts than the winner; ``earlier_batch``: same ts,
    lower batch; ``tie``: same ts and batch. When the winning row occurs
    several times, one copy wins and the others are listed as ``tie``.
    """
    cols = list(CHANGE_COLUMNS)
    rows = changes.select(*cols)
    winners = rows.groupBy(*KEY).agg(F.max(_version(rows)).alias("_w"))
    w = winners.select(*[F.col(k).alias(f"_k_{k}") for k in KEY], "_w")
    cond = F.col("city").eqNullSafe(F.col("_k_city")) & (F.col("uuid") == F.col("_k_uuid"))
    joined = rows.join(w, cond, "inner")
    same = F.col("_w").eqNullSafe(_version(rows))
    reason = (F.when(F.col("ts") < F.col("_w.ts"), F.lit("older_version"))
              .when(F.col("batch_seq") < F.col("_w.batch_seq"), F.lit("earlier_batch"))
              .otherwise(F.lit("tie")))
    losers = joined.where(~same).select(*cols, reason.alias("reason"))
    # Extra copies of the winning row: count them per key and repeat all but one.
    copies = joined.where(same).groupBy(*KEY, "_w").agg(F.count(F.lit(1)).alias("_c")) \
        .where(F.col("_c") > 1)
    extra = copies.select(*KEY, "_w", F.explode(F.array_repeat(F.lit(1), (F.col("_c") - 1).cast("int"))))
    extra = extra.select(F.col("_w.ts").alias("ts"), "uuid", F.col("_w.rider").alias("rider"),
                         F.col("_w.driver").alias("driver"), F.col("_w.fare").alias("fare"), "city",
                         F.col("_w.batch_seq").alias("batch_seq"), F.lit("tie").alias("reason"))
    return losers.unionByName(extra)


def key_history(changes: DataFrame) -> DataFrame:
    """Per key: changes, versions, batches, first and last ts, and late changes.

    A change is late when its ts is below the largest ts that an earlier
    batch delivered for the key. Batch maxima are scanned per key (one row
    per key and batch) and joined back.
    """
    rows = changes.select(*CHANGE_COLUMNS)
    per_batch = rows.groupBy(*KEY, "batch_seq").agg(F.max("ts").alias("_bmax"))
    earlier = Window.partitionBy(*KEY).orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_prior", F.max("_bmax").over(earlier)).drop("_bmax")
    flagged = rows.join(per_batch.select(F.col("city").alias("_c"), F.col("uuid").alias("_u"),
                                         F.col("batch_seq").alias("_b"), "_prior"),
                        rows["city"].eqNullSafe(F.col("_c")) & (rows["uuid"] == F.col("_u"))
                        & (rows["batch_seq"] == F.col("_b")), "left")
    late = F.coalesce(F.col("ts") < F.col("_prior"), F.lit(False))
    return flagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("ts").alias("n_versions"),
        F.count_distinct("batch_seq").alias("n_batches"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(late).alias("late_changes"))


def change_feed(changes: DataFrame) -> DataFrame:
    """The rows that each batch inserted into the keyed table or updated there."""
    best = changes.groupBy(*KEY, "batch_seq").agg(F.max(_version(changes)).alias("own"))
    batches = Window.partitionBy(*KEY).orderBy("batch_seq")
    row = lambda version: F.struct(*(F.col(version)[c] for c in ("ts", "rider", "driver", "fare")))
    return (best.withColumn("before", F.max("own").over(batches.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("before").isNull() | (F.col("own") > F.col("before")) & ~row("own").eqNullSafe(row("before")))
            .select("batch_seq", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("op"), "own.ts", "uuid",
                    "own.rider", "own.driver", "own.fare", "city"))


def fare_by_city(current: DataFrame) -> DataFrame:
    """Per city partition: trips, fares present, fare total and mean."""
    return current.groupBy("city").agg(
        F.count(F.lit(1)).alias("trips"), F.count("fare").alias("fares"),
        F.sum("fare").alias("fare_sum"), F.avg("fare").alias("fare_avg"))


def fare_filter(current: DataFrame, min_fare: float = 20.0) -> DataFrame:
    """Current trips with fare above ``min_fare``, columns reordered."""
    return current.where(F.col("fare") > F.lit(float(min_fare))).select(
        "ts", "uuid", "fare", "rider", "driver", "city")


def register_snapshot_view(changes: DataFrame, name: str) -> DataFrame:
    """Expose the current rows of an append-only change table as a temporary view.

    The view resolves versions when it is queried, so appended batches show
    up without rewriting stored files (merge on read).
    """
    current = resolve_latest(changes)
    current.createOrReplaceTempView(name)
    return current
