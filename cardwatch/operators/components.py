"""Connected components of a graph given as an edge table.

Each round applies two steps to every node: its larger neighbours, then its smaller ones, are linked to the
smallest node next to it. Components turn into stars around their smallest node in a number of rounds that grows
with the logarithm of a chain's length. Edges and neighbour minima are written before they are joined, so
adaptive execution can split the partition of a node with very many neighbours. There is no limit on rounds:
every round but the last removes links between nodes that are no smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir


def _link_to_smallest(links: DataFrame, path: str, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of the node and its neighbours."""
    spark = links.sparkSession
    if larger:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        links.write.parquet(f"{path}/links")
        links = spark.read.parquet(f"{path}/links")
    links.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least")).write.parquet(f"{path}/least")
    joined = links.join(spark.read.parquet(f"{path}/least"), "high")
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    moved.where("high > low").distinct().write.parquet(f"{path}/moved")
    return spark.read.parquet(f"{path}/moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a and b) with the smallest node that it is linked to.

    Returns node and component, with a row for each node that has an edge to another one; edges with a null end
    and edges from a node to itself link nothing.
    """
    run = new_run_dir(edges.sparkSession, "components")
    (edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
     .distinct().write.parquet(f"{run}/edges"))
    links = edges.sparkSession.read.parquet(f"{run}/edges")
    turn = 0
    while True:
        links = _link_to_smallest(_link_to_smallest(links, f"{run}/{turn}-larger", True), f"{run}/{turn}-smaller", False)
        # Stars: no node is both the smaller end of one link and the larger end of another, or of two.
        twice = links.groupBy("high").count().where("count > 1").select("high")
        between = links.select(F.col("low").alias("high")).distinct().join(links.select("high").distinct(), "high")
        if twice.unionByName(between).isEmpty():
            break
        turn += 1
    roots = links.select(F.col("low").alias("node")).distinct()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
