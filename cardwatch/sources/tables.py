"""Reading the raw input tables.

Each daily file arrives as a set of rows tagged with its file name in
``source_file``; all the files of one kind form one table. Tables are read
from ``<root>/<name>.parquet``. Only the columns a job selects are read, and
filters on ``source_file`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw, staging, warehouse or report table stored as Parquet."""
    return spark.read.parquet(table_path(root, name))
