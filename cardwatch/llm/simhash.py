"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint has two halves of 32 bits. Of two fingerprints that differ in at most three bits, one half differs in at
most one, so each half is looked up in a table under its own value and under every value one bit away. As it is enough
that one of the two finds the other, only bits that are not set are flipped. What is found is compared in full.

Many similar texts can share a half. Where a table entry is crowded, its fingerprints are not compared with each other
but with points close by: one that is a bit away from a point, and one that is two bits away, are three bits apart at
most. All of a point's fingerprints are linked to one of those next to it, which joins the same groups with a number of
rows in proportion to the fingerprints.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from cardwatch.llm.text import read_documents, whole_text
from cardwatch.operators.components import connected_components
from cardwatch.session import new_run_dir

WORDS = 3
SEED = 42
#: Fingerprints are linked up to this many differing bits; the search relies on it being three.
MOST_BITS = 3
#: Rows of a table entry from which it is searched by points.
CROWD = 256
#: Shingles whose bits are counted at a time.
CHUNK = 100_000

LOW_HALF = 0xFFFFFFFF
#: All numbers of 32 bits with at most one, and at most two, bits set.
ONE_BIT = [0, *(1 << bit for bit in range(32))]
TWO_BITS = ONE_BIT + [a | b for a, b in combinations(ONE_BIT[1:], 2)]


def fingerprint(text: str) -> int:
    """The SimHash of a text's runs of three words; of all its words if it has fewer, and 0 if it has none.

    Words are what ASCII white space separates; A to Z are lowered. Repeated runs count each time. A bit is set if it
    is set in more than half of the runs' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts, runs = [0, *ends], max(1, len(words) - WORDS + 1)
    spans = zip(starts[:runs], ends[min(WORDS, len(words)) - 1 :])
    hashes = np.fromiter((xxh64_intdigest(line[start : end - 1], SEED) for start, end in spans), np.uint64, runs)
    counts = sum(np.unpackbits(hashes[at : at + CHUNK, None].view(np.uint8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for at in range(0, runs, CHUNK))
    return int(np.packbits(2 * counts > runs, bitorder="little").view(np.uint64)[0])


@pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprints as signed numbers with the same bits."""
    return pd.Series(np.array([fingerprint(text) for text in texts], dtype=np.uint64).view(np.int64))


def masked(values: list[int]) -> Column:
    return F.array(*[F.lit(value).cast("long") for value in values])


def table_entries(prints: DataFrame) -> DataFrame:
    """Both halves of each fingerprint under their own value (``own``) and under those with one more bit set.

    Returns key, own, rest (the other half) and fingerprint.
    """
    low, high = F.col("fingerprint").bitwiseAND(F.lit(LOW_HALF)), F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("side"), low.alias("half"), high.alias("rest")),
        F.struct(F.lit(LOW_HALF + 1).alias("side"), high.alias("half"), low.alias("rest")))).alias("h"))
    values = F.array_distinct(F.transform(masked(ONE_BIT), lambda bit: F.col("h.half").bitwiseOR(bit)))
    return halves.select("h", "fingerprint", F.explode(values).alias("value")).select(
        (F.col("value") + F.col("h.side")).alias("key"), (F.col("value") == F.col("h.half")).alias("own"),
        "h.rest", "fingerprint")


def compared_links(entries: DataFrame) -> DataFrame:
    """Links between fingerprints that share a key, one of them as its own; each two are compared in full."""
    own = entries.where("own").select("key", F.col("fingerprint").alias("a"))
    others = entries.select("key", F.col("own").alias("both"), F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return own.join(others, "key").where((~F.col("both") | (F.col("a") < F.col("b"))) & (differing <= MOST_BITS)).select(
        "a", "b")


def pointed_links(entries: DataFrame) -> DataFrame:
    """Links that join the same fingerprints as ``compared_links``, found by way of points near their other halves.

    A fingerprint under its own key may be two bits away from a point, another, which has spent a bit on the key, one.
    A point has at most 1,585 such fingerprints around it, as they differ.
    """
    def points(rows: DataFrame, bits: list[int]) -> DataFrame:
        near = F.transform(masked(bits), lambda bit: F.col("rest").bitwiseXOR(bit))
        return rows.select("key", "fingerprint", F.explode(near).alias("point"))

    own = entries.where("own")
    hubs = points(own, ONE_BIT).groupBy("key", "point").agg(F.min("fingerprint").alias("a"))
    around = points(own, TWO_BITS).unionByName(points(entries.where("NOT own"), ONE_BIT))
    return hubs.join(around.withColumnRenamed("fingerprint", "b"), ["key", "point"]).where("a != b").select("a", "b")


def fingerprint_links(prints: DataFrame, run: str) -> DataFrame:
    """Links (a, b) that join all fingerprints that differ in few bits, directly or through others.

    ``prints`` has each fingerprint once; tables are written below the folder ``run``.
    """
    spark = prints.sparkSession
    entries = table_entries(prints)
    (entries.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("own").alias("found"))
     .where("rows > 1 AND found").select("key", (F.col("rows") > CROWD).alias("crowded")).write.parquet(f"{run}/keys"))
    entries.join(spark.read.parquet(f"{run}/keys"), "key").write.parquet(f"{run}/entries")
    shared = spark.read.parquet(f"{run}/entries")
    return compared_links(shared.where("NOT crowded")).unionByName(pointed_links(shared.where("crowded")))


def find_similar_prints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed), component_id (the smallest doc_id linked to it).

    A null text counts as empty; all texts without words share the fingerprint 0, which is linked like any other.
    Rows that repeat a doc_id are each judged by their own text. A row without a doc_id gets the smallest doc_id of its
    group, or null if no row of the group has one.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "simhash")
    docs.select("doc_id", fingerprints(whole_text("text")).alias("fingerprint")).write.parquet(f"{run}/documents")
    printed = spark.read.parquet(f"{run}/documents")
    printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{run}/prints")
    prints = spark.read.parquet(f"{run}/prints")

    groups = connected_components(fingerprint_links(prints.select("fingerprint"), run))
    prints.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first").write.parquet(
        f"{run}/grouped")
    grouped = spark.read.parquet(f"{run}/grouped")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    single = prints.join(groups.select(F.col("node").alias("fingerprint")), "fingerprint", "left_anti")
    (grouped.join(smallest, "component").select("fingerprint", F.col("smallest").alias("component_id"))
     .unionByName(single.select("fingerprint", F.col("first").alias("component_id"))).write.parquet(f"{run}/final"))
    return printed.join(spark.read.parquet(f"{run}/final"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_prints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, in hexadecimal digits, and the group of similar ones that it belongs to."""
    found = find_similar_prints(read_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
