"""Continuous ingestion of transactions files into the fact table.

Each landed file is validated (invalid rows go to quarantine), cut at the
watermark stored by earlier days and appended to its ``batch_date``
partition; then the new watermark and the file's ledger entry are written.
Replaying a micro-batch after a restart rewrites the same partitions, and a
file already in the ledger is skipped, so no row is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import write_batch_partition
from cardwatch.sources import transactions
from cardwatch.streaming.daily_batches import _days_in, _is_first
from cardwatch.streaming.files import transaction_file_stream


def load_transactions_file(spark: SparkSession, wh: Warehouse, rows: DataFrame, day: dt.date, name: str,
                           first: bool) -> None:
    """Quarantine, fact append and watermark for one transactions file."""
    if name in wh.consumed_files():
        return
    wm_before = None if first else wh.stored_watermark(day)
    # The day is known, so it isn't worked out for each line.
    validated = transactions.validate_transactions(rows).drop("batch_date").persist()
    try:
        quarantine = validated.where(F.col("reason").isNotNull()).select(
            "source_file", "trans_id", "transaction_date", "amount", "reason")
        write_batch_partition(quarantine.withColumn("batch_date", F.lit(day)), wh.path("stg_quarantine"))
        valid = validated.where(F.col("reason").isNull())
        day_max = valid.agg(F.max("trans_date")).first()[0]
        if wm_before is not None:
            valid = valid.where(F.col("trans_date") > F.lit(wm_before))
        facts = valid.select(*transactions.TYPED_COLUMNS[1:]).withColumn("batch_date", F.lit(day))
        write_batch_partition(facts, wh.path("fact_transactions"))
        marks = [w for w in (wm_before, day_max) if w is not None]
        wm = spark.createDataFrame([(day, wm_before, max(marks) if marks else None)], wh.schema("meta_watermark"))
        write_batch_partition(wm, wh.path("meta_watermark"))
        ledger = spark.createDataFrame([(name, "transactions", day)], wh.schema("meta_ledger"))
        write_batch_partition(ledger, wh.path("meta_ledger"))
    finally:
        validated.unpersist()


def stream_transactions_to_fact(spark: SparkSession, landing_dir: str, warehouse_root: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    wh = Warehouse(spark, warehouse_root)
    stream = transaction_file_stream(spark, landing_dir)

    wh.init()

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        for day, name in _days_in(batch_df):
            load_transactions_file(spark, wh, batch_df.where(F.col("source_file") == F.lit(name)), day, name,
                                   _is_first(wh, day))

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
