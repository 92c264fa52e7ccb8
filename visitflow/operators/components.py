"""Connected components of a graph held in a table of links.

Each pass replaces links by links to smaller neighbours, first of the larger
ends and then of the smaller ones, until every node links straight to the
smallest node it can reach. Passes grow with the logarithm of the longest
path. Every pass is written to the shared folder, so a lost executor costs at
most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of numbers or strings: each ``node`` with a smaller reachable node, and the smallest one.

    Nodes that are the smallest of their component, or have no link, are not
    listed. Repeated links, links of a node to itself and links in either
    direction are allowed; links with a null end are ignored.
    """
    # `high` links to the smaller node `low`.
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct())
    while True:
        smallest = links.groupBy("high").agg(F.min("low").alias("least"))
        # Every larger neighbour of a node links to the node's smallest neighbour.
        large = (links.join(smallest.withColumnRenamed("high", "low"), "low", "left")
                 .select("high", F.coalesce("least", "low").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        # Every smaller neighbour of a node links to the smallest of them, and so does the node.
        small = (large.join(smallest, "high").where("low <> least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = _stored(small.union(smallest.select("high", F.col("least").alias("low"))).distinct())
        # Done when no node has two links and no link leads on.
        onward = links.groupBy("high").count().where("count > 1").select("high")
        chained = links.join(links.select(F.col("high").alias("low")), "low", "left_semi").select("high")
        if onward.union(chained).isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
