"""Rings of related identities: clients linked by a shared passport or phone.

Clients are linked when they share a non-NULL passport or phone (exact
text); groups are the connected components of those links. Links are never
expanded into client pairs: each client is linked to the first client of each
of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.session import new_run_dir


def client_keys(clients: DataFrame, keys: tuple[str, ...] = ("passport_num", "phone")) -> DataFrame:
    """(client_id, key) pairs for each non-NULL linking attribute, the attribute name tagging the key."""
    parts = [clients.where(F.col(k).isNotNull())
             .select("client_id", F.concat(F.lit(f"{k}:"), F.col(k)).alias("key")) for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def client_links(memberships: DataFrame) -> DataFrame:
    """Link each client to the first client of each of its keys: one row per client and key at most.

    Links and first clients are written before they are joined, so adaptive execution can split a key that very
    many clients share.
    """
    spark, run = memberships.sparkSession, new_run_dir(memberships.sparkSession, "identity")
    memberships.write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    keys.groupBy("key").agg(F.min("client_id").alias("first")).write.parquet(f"{run}/first")
    return keys.join(spark.read.parquet(f"{run}/first"), "key").select(F.col("client_id").alias("a"), F.col("first").alias("b"))


def linked_client_groups(clients: DataFrame) -> DataFrame:
    """Clients in groups of two or more, with the group's smallest id and its size."""
    linked = connected_components(client_links(client_keys(clients)))
    labels = linked.select(F.col("node").alias("client_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return labels.join(sizes, "label").select("client_id", F.col("label").alias("group_id"), "group_size")
