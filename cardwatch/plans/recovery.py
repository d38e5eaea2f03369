"""Bring back operations that the daily loads lost, and rebuild the fraud report with them.

Two kinds of valid operations never reach the facts: those that arrive after a newer one has moved the watermark, and
those quarantined only because their time or amount is written differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import batch_date_of
from cardwatch.operators import report
from cardwatch.operators.facts import FACT_COLUMNS
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import overwrite_table, write_batch_partition
from cardwatch.sources import transactions


def lost_operations(model: FraudModel, known: DataFrame) -> DataFrame:
    """Operations that parse, if need be once their notation is mended, and whose id ``known`` facts lack.

    A valid operation that is not among the facts came late. Rows alike in all but their file count once, under their
    first day.
    """
    mended = transactions.parse_transactions(model.raw("card_transactions").withColumns(
        {"transaction_date": transactions.mended_time(), "amount": transactions.mended_amount()}))
    lost = mended.join(known.select("trans_id"), "trans_id", "left_anti")
    return (lost.groupBy(*[c for c in FACT_COLUMNS if c != "batch_date"])
            .agg(F.min("batch_date").alias("batch_date")).select(*FACT_COLUMNS))


def recover_operations(model: FraudModel, wh: Warehouse) -> DataFrame:
    """Write facts, quarantine and report with the lost operations; return the report.

    Its column ``change`` says whether a finding is new, has a later event than before, or is the same.
    """
    wh.init()
    write_batch_partition(model.fact_transactions, wh.path("fact_transactions"))
    loaded = wh.read("fact_transactions")
    overwrite_table(lost_operations(model, loaded), wh.path("recovered"))
    recovered = model.spark.read.parquet(wh.path("recovered"))

    operations = loaded.withColumn("recovered", F.lit(False)).unionByName(
        recovered.withColumn("recovered", F.lit(True)))
    findings = report.document_findings(model.flagged(("recovered",), operations))
    overwrite_table(report.changed_report(findings), wh.path("changes"))
    changes = model.spark.read.parquet(wh.path("changes"))
    wh.replace_report(changes.drop("change"))

    still_wrong = model.quarantine.where(~transactions.parses_when_mended())
    # All days at once, so that nothing stays of a day whose rows were all repaired.
    (still_wrong.withColumn("batch_date", batch_date_of("source_file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("batch_date").parquet(wh.path("stg_quarantine")))
    recovered.write.mode("append").partitionBy("batch_date").parquet(wh.path("fact_transactions"))
    return changes
