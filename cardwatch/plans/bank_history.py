"""Keep dated versions of the bank's clients and accounts, and judge each operation by the documents valid on its day.

The bank only shows what holds today. With the latest dates alone, a renewed passport or contract clears findings that
were right at their time. Each day's extract is therefore compared with the versions kept so far, and rows that
are new or differ are stored under that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators import mart, report, rules
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import replace_day, run_together
from cardwatch.sources import bank

#: Tables of versions and the keys of their rows.
VERSIONS = {"hist_clients": "client_id", "hist_accounts": "account_num"}


def keep_changes(wh: Warehouse, name: str, extract: DataFrame, day: dt.date) -> None:
    """Store the rows of a day's extract that differ from the last version of an earlier day.

    A key has one row in an extract. One that is missing keeps its last version. A day can be loaded again; if its
    extract has changed since, the days after it have to be loaded again too.
    """
    key = VERSIONS[name]
    values = F.struct(*[column for column in extract.columns if column != key])
    last = wh.before(name, day).groupBy(key).agg(F.max_by(values, "batch_date").alias("last"))
    changed = extract.join(last, key, "left").where(~values.eqNullSafe(F.col("last"))).select(extract.columns)
    replace_day(changed, wh.path(name), day)


def load_extracts(wh: Warehouse, day: dt.date, clients: DataFrame, accounts: DataFrame) -> None:
    """Take in what the bank shows of its clients and accounts on a day."""
    run_together(lambda: keep_changes(wh, "hist_clients", bank.stage_clients(clients), day),
                 lambda: keep_changes(wh, "hist_accounts", bank.stage_accounts(accounts), day))


def with_periods(versions: DataFrame, name: str) -> DataFrame:
    """Versions with the days from and until which they hold; a key's first one also holds before, its last one ever after."""
    key = VERSIONS[name]
    in_order = Window.partitionBy(key).orderBy("batch_date")
    first = F.lag("batch_date").over(in_order).isNull()
    return versions.select("*", F.when(~first, F.col("batch_date")).alias(f"{name}_from"),
                           F.lead("batch_date").over(in_order).alias(f"{name}_until")).drop("batch_date")


def holds(name: str, day: Column) -> Column:
    start, end = F.col(f"{name}_from"), F.col(f"{name}_until")
    return (start.isNull() | (day >= start)) & (end.isNull() | (day < end))


def dated_report(model: FraudModel, wh: Warehouse) -> DataFrame:
    """Replace the report by one that judges each operation by the client's and account's version of its day."""
    clients, accounts = (with_periods(wh.read(name), name) for name in VERSIONS)
    holders = rules.mark_blacklisted(mart.card_holders(clients, accounts, model.cards), model.listed)
    operations = mart.transaction_mart(holders, model.fact_transactions, model.terminal_cities)
    day = F.to_date("trans_date")
    then = operations.where(holds("hist_clients", day) & holds("hist_accounts", day))
    wh.replace_report(report.fraud_report(rules.flag_operations(then)))
    return wh.read("rep_fraud")
