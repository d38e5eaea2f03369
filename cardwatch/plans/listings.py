"""Bring back blacklisted passports that the daily loads missed, and rebuild the fraud report with them.

A load takes only entries that are newer than the watermark, so back-dated and undated ones never reach the blacklist.
Others are on it, but written with other spaces than the bank writes its clients' passports, and so match no client.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators import facts, mart, report, rules
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import overwrite_table, replace_day, run_together


def without_spaces(passport: str) -> Column:
    return F.translate(passport, " ", "")


def missed_listings(model: FraudModel, known: DataFrame) -> DataFrame:
    """Listed passports, as delivered and as the bank writes them, that the blacklist ``known`` lacks.

    Each has the first entry date and file date of all spellings, so that plain text comparison finds the client.
    """
    delivered = model.blacklist_rows.select("passport_num", "entry_dt", "batch_date")
    first = delivered.groupBy(without_spaces("passport_num").alias("number")).agg(
        F.min("entry_dt").alias("entry_dt"), F.min("batch_date").alias("batch_date"))
    spellings = delivered.select("passport_num").union(model.clients.select("passport_num")).distinct()
    return (spellings.join(known.select("passport_num").distinct(), "passport_num", "left_anti")
            .withColumn("number", without_spaces("passport_num")).join(first, "number")
            .select("passport_num", "entry_dt", F.coalesce("batch_date", F.lit(model.first_batch_date)).alias("batch_date")))


def recover_listings(model: FraudModel, wh: Warehouse) -> DataFrame:
    """Add the missed passports to the blacklist of a loaded warehouse and rebuild its report for rules 1 and 2.

    Returns the report; its column ``change`` says whether a finding is new, has a later event than before, or is the
    same. Rows of rules 3 and 4 stay in the stored report, which the next day's load builds on. The blacklist is written
    last: a run that was stopped can be repeated, and a further run adds nothing.
    """
    spark = model.spark
    known = wh.read("fact_passport_blacklist")
    overwrite_table(missed_listings(model, known), wh.path("missed_listings"))
    missed = spark.read.parquet(wh.path("missed_listings"))

    # No passport is in both lists.
    listed = facts.listed_passports(known).withColumn("missed", F.lit(False)).unionByName(
        facts.listed_passports(missed).withColumn("missed", F.lit(True)))
    holders = rules.mark_blacklisted(model.holders, listed)
    operations = mart.transaction_mart(holders, model.fact_transactions, model.terminal_cities)
    findings = report.document_findings(rules.flag_operations(operations)).withColumn(
        "recovered", (F.col("event_type") == "1") & ~F.col("expired") & F.coalesce("missed", F.lit(False)))
    overwrite_table(report.changed_report(findings), wh.path("changes"))
    changes = spark.read.parquet(wh.path("changes"))

    last = wh.day_before(dt.date.max)
    whole = changes.drop("change")
    if last:
        whole = whole.unionByName(wh.day("rep_fraud_daily", last).where(F.col("event_type").isin("3", "4")))
    overwrite_table(whole, wh.path("stg_report"))
    whole = spark.read.parquet(wh.path("stg_report"))
    writes = [partial(wh.replace_report, whole)]
    if last:
        writes.append(partial(replace_day, whole, wh.path("rep_fraud_daily"), last))
    run_together(*writes)
    missed.write.mode("append").partitionBy("batch_date").parquet(wh.path("fact_passport_blacklist"))
    return changes
