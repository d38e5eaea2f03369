"""Daily loads that carry changed and deleted dimension rows and refuse values that are too long for their column.

Each dimension is written as a complete snapshot per day. A day builds on the snapshot of the day before and replaces its
own, so it can be stopped at any step and run again. A changed city or expiry can touch any old operation, so the report
is rebuilt from all facts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import mart, report, rules
from cardwatch.operators.dimensions import apply_deletions, scd1_upsert, terminal_cities
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import overwrite_table, replace_day, run_together

#: Each staging table with the feed whose widths hold for it.
FEEDS = {"stg_transactions": "card_transactions", "stg_terminals": "terminal_snapshots", "stg_blacklist": "passport_blacklist",
         "stg_clients": "bank_clients", "stg_accounts": "bank_accounts", "stg_cards": "bank_cards"}
#: Snapshots, the staging tables that feed them, and their keys.
SNAPSHOTS = {"snap_terminals": ("stg_terminals", "terminal_id"), "snap_clients": ("stg_clients", "client_id"),
             "snap_accounts": ("stg_accounts", "account_num"), "snap_cards": ("stg_cards", "card_num")}


def fitted(rows: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut spaces beyond each column's width; ``too_long`` names the first column whose value still doesn't fit."""
    def beyond(name: str, width: int) -> Column:
        return F.trim(F.substring(name, F.lit(width + 1), F.length(name)))

    too_long = F.coalesce(*[F.when(beyond(name, width) != "", F.lit(name)) for name, width in widths.items()])
    return rows.withColumns({name: F.substring(name, 1, width) for name, width in widths.items()} | {"too_long": too_long})


class ChangedDimensions:
    """What one day's load does differently: refused rows, dimension snapshots and the report built on them."""

    def __init__(self, wh: Warehouse, day: dt.date, before: dt.date | None):
        self.wh, self.day, self.before = wh, day, before
        self.listed: dict[str, DataFrame] = {}

    def accepted(self, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The rows that fit, and a record of the others; transactions keep theirs, with a reason."""
        accepted, refused = {}, []
        for name, rows in staged.items():
            widths = {"card_num" if column == "card" else column: width
                      for column, width in schemas.FIELD_WIDTHS[FEEDS[name]].items()}
            fit = fitted(rows, widths)
            refused.append(fit.where("too_long IS NOT NULL").select(
                F.lit(FEEDS[name]).alias("table_name"), F.col("too_long").alias("column_name"),
                F.to_json(F.struct(*rows.columns)).alias("content")))
            self.listed[name] = fit
            if name == "stg_transactions":
                accepted[name] = fit.withColumn("reason", F.coalesce("reason", F.when(
                    F.col("too_long").isNotNull(), F.lit("too_long")))).drop("too_long")
            else:
                accepted[name] = fit.where("too_long IS NULL").drop("too_long")
        replace_day(reduce(DataFrame.unionByName, refused), self.wh.path("stg_refused"), self.day)
        return accepted

    def write_snapshot(self, name: str, batch_time: Column, delivered: bool) -> None:
        """The dimension after the day: new and changed rows taken over, and those that the file lacks marked.

        A key listed with several different rows keeps its stored row and is set aside. Without a file the dimension
        stays as it is.
        """
        stage_name, key = SNAPSHOTS[name]
        old = self.wh.day(name, self.before)
        if not delivered:
            replace_day(old, self.wh.path(name), self.day)
            return
        stage = self.wh.spark.read.parquet(self.wh.path(stage_name))
        attributes = [c for c in old.columns if c not in (key, "create_dt", "update_dt", "deleted")]
        new, conflicts = scd1_upsert(old, stage, key, attributes, batch_time)
        replace_day(apply_deletions(new, self.listed[stage_name], key), self.wh.path(name), self.day)
        replace_day(conflicts.select(F.col(key).alias("key"), "variants"), self.wh.path(f"{name}_conflicts"), self.day)

    def write_snapshots(self, batch_time: Column, terminals_delivered: bool) -> None:
        run_together(*[lambda name=name: self.write_snapshot(name, batch_time, name != "snap_terminals" or terminals_delivered)
                       for name in SNAPSHOTS])

    def rebuild_report(self, rule_set: tuple[int, ...]) -> None:
        """The report over all facts with the dimensions as they stand after the day, deleted rows included."""
        wh, day = self.wh, self.day
        holders = mart.card_holders(*[wh.day(name, day) for name in ("snap_clients", "snap_accounts", "snap_cards")])
        listed = wh.upto("fact_passport_blacklist", day).groupBy("passport_num").agg(F.min("batch_date").alias("listed_on"))
        operations = mart.transaction_mart(rules.mark_blacklisted(holders, listed), wh.upto("fact_transactions", day),
                                           terminal_cities(wh.day("snap_terminals", day)))
        overwrite_table(rules.flag_operations(operations), wh.path("stg_flagged"))
        flagged = wh.spark.read.parquet(wh.path("stg_flagged"))
        sequence = rules.card_operation_sequence(rules.collapse_operations(flagged)) if {3, 4} & set(rule_set) else None
        replace_day(report.fraud_report(flagged, sequence, rule_set), wh.path("rep_fraud_daily"), day)
