"""Extracts of the bank system's clients, accounts and cards.

The bank system is relational; each day its three tables are extracted in
full. :func:`read_bank_jdbc` reads a table in parallel partitions through
Spark's JDBC source, split by ``predicates`` (the keys are text, so ranges of
a numeric column are not available) or by a numeric ``partition_column``.
The ``stage_*`` functions bind the extracted columns to the staging layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLIENT_COLUMNS = ("client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                  "passport_valid_to", "phone")


def read_bank_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   predicates: Sequence[str] | None = None, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read one bank table over JDBC in parallel partitions, with no filter on the rows."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def key_ending_predicates(column: str, digits: int = 1) -> list[str]:
    """Split a text key by its last digits into ``10 ** digits`` partitions, plus one for the rest.

    A bank's numbers mostly start alike, so only their endings spread evenly. Trailing spaces don't count.
    """
    preds = [f"rtrim({column}) LIKE '%{ending:0{digits}d}'" for ending in range(10 ** digits)]
    return [*preds, f"({column} IS NULL OR NOT ({' OR '.join(preds)}))"]


def stage_clients(df: DataFrame) -> DataFrame:
    """Clients in warehouse order; the source's audit columns are not carried."""
    return df.select(*CLIENT_COLUMNS)


def stage_accounts(df: DataFrame) -> DataFrame:
    """Accounts with ``account`` renamed to ``account_num`` when the source uses that name."""
    if "account" in df.columns and "account_num" not in df.columns:
        df = df.withColumnRenamed("account", "account_num")
    return df.select("account_num", "valid_to", "client")


def stage_cards(df: DataFrame) -> DataFrame:
    """Cards with their source audit columns; the trailing space of the number is kept."""
    if "account" in df.columns and "account_num" not in df.columns:
        df = df.withColumnRenamed("account", "account_num")
    return df.select("card_num", "account_num", F.col("create_dt").cast("timestamp_ntz"),
                     F.col("update_dt").cast("timestamp_ntz"))
