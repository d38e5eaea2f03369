"""Data-quality checks on the raw feeds and the bank extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import card_key, dimension_card_key


def field_widths(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Per column of one table: rows longer than the warehouse width and the longest length.

    One scan computes every column's counts; the result is unpivoted to one
    row per column and kept only where something is too long.
    """
    aggs = []
    for col, width in widths.items():
        n = F.length(F.col(col))
        aggs.append(F.count_if(n > width).alias(f"{col}__over"))
        aggs.append(F.max(F.when(n > width, n)).alias(f"{col}__max"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(width).cast("int").alias("width"), F.col(f"{col}__over").alias("rows_over"),
                     F.col(f"{col}__max").cast("int").alias("max_length"))
            for col, width in widths.items()]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("rows_over") > 0)


def check_field_widths(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> DataFrame:
    parts = [field_widths(tables[t], t, w) for t, w in widths.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    keys = clients.select(F.col("client_id").alias("client")).distinct()
    return accounts.select("account_num", "client").join(keys, "client", "left_anti").select("account_num", "client")


def orphan_cards(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    keys = accounts.select("account_num").distinct()
    return cards.select("card_num", "account_num").join(keys, "account_num", "left_anti").select("card_num",
                                                                                                 "account_num")


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Operation ids delivered in more than one row, and whether the copies differ."""
    other = [c for c in raw.columns if c not in ("source_file",)]
    repeated = raw.groupBy("trans_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (raw.join(repeated, "trans_id").groupBy("trans_id")
            .agg(F.max("copies").alias("copies"), F.count_distinct("source_file").alias("files"),
                 (F.count_distinct(F.struct(*other)) > 1).alias("conflicting")))


def shared_passports(clients: DataFrame) -> DataFrame:
    """Passports held by two or more clients, with the sorted client ids.

    Passports are counted first (partial aggregation), and ids are collected
    only for the shared ones; each list is exactly the group the result names.
    """
    counts = clients.groupBy("passport_num").agg(F.count(F.lit(1)).alias("clients")).where(F.col("clients") > 1)
    shared = clients.select("passport_num", "client_id").join(counts.select("passport_num"), "passport_num")
    ids = shared.groupBy("passport_num").agg(F.array_sort(F.collect_list("client_id")).alias("client_ids"))
    return counts.join(ids, "passport_num").select("passport_num", "clients", "client_ids")


def unmatched_card_transactions(facts: DataFrame, cards: DataFrame) -> DataFrame:
    keys = cards.select(dimension_card_key("card_num").alias("card")).distinct()
    used = facts.groupBy(card_key("card_num").alias("card")).agg(
        F.count(F.lit(1)).alias("operations"), F.min("trans_date").alias("first_seen"),
        F.max("trans_date").alias("last_seen"))
    return used.join(keys, "card", "left_anti")


def unknown_terminal_transactions(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    keys = snapshots.select(F.col("terminal_id").alias("terminal")).distinct()
    used = facts.groupBy("terminal").agg(F.count(F.lit(1)).alias("operations"),
                                         F.count_distinct("card_num").alias("cards"))
    return used.join(keys, "terminal", "left_anti")
