"""Finding the daily batches among delivered files.

A batch is the triple of files named ``<kind>_DDMMYYYY``: transactions,
terminals and blacklist. Batches run in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import batch_date_of

#: How the names of each kind of file begin.
FILE_PREFIXES = {"transactions": "transactions_", "terminals": "terminals_", "blacklist": "passport_blacklist_"}


def _files(df: DataFrame, kind: str) -> DataFrame:
    return (df.select("source_file").distinct()
            .select(batch_date_of("source_file").alias("batch_date"), F.col("source_file").alias(f"{kind}_file")))


def discover_daily_batches(transactions: DataFrame, terminals: DataFrame, blacklist: DataFrame) -> DataFrame:
    """One row per day found in any file name, with the file of each kind (NULL if missing)."""
    t, m, b = _files(transactions, "transactions"), _files(terminals, "terminals"), _files(blacklist, "blacklist")
    days = t.join(m, "batch_date", "full").join(b, "batch_date", "full")
    complete = (F.col("transactions_file").isNotNull() & F.col("terminals_file").isNotNull()
                & F.col("blacklist_file").isNotNull())
    return days.select("batch_date", "transactions_file", "terminals_file", "blacklist_file",
                       complete.alias("complete"))


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The files of a landing folder and its subfolders, whole: path and content."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
            .select("path", "content"))


def list_landed_files(files: DataFrame) -> DataFrame:
    """Files by name, kind and day, without reading their content; files of the same name are one."""
    name = F.substring_index("path", "/", -1)
    kind = F.coalesce(*[F.when(name.startswith(prefix), F.lit(kind)) for kind, prefix in FILE_PREFIXES.items()])
    return (files.select(name.alias("file_name"), kind.alias("kind"), batch_date_of(name).alias("batch_date"))
            .where("kind IS NOT NULL AND batch_date IS NOT NULL").distinct())


def batches_from_listing(listing: DataFrame) -> DataFrame:
    """Pivot a landing listing into one row per day with the file of each kind."""
    pivot = listing.groupBy("batch_date").pivot("kind", list(FILE_PREFIXES)).agg(F.min("file_name"))
    complete = F.lit(True)
    for k in FILE_PREFIXES:
        complete = complete & F.col(k).isNotNull()
    return pivot.select("batch_date", *[F.col(k).alias(f"{k}_file") for k in FILE_PREFIXES],
                        complete.alias("complete"))
