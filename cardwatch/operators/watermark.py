"""Batch calendar and the load watermark.

The watermark is the newest valid operation time loaded so far. A later
day's load keeps only operations strictly after the watermark stored by the
previous day, so late and repeated lines drop. The watermark is the running
maximum of each file's newest time, so it never moves backwards, and a day
with no valid rows keeps it.

Tables here have one row per batch day. Their windows have no partition
key on purpose: the number of rows is the number of delivered days, not a
function of the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_high_watermarks(validated: DataFrame) -> DataFrame:
    """Per transactions file: valid rows and their newest time, over the whole unfiltered file.

    ``validated`` comes from :func:`cardwatch.sources.transactions.validate_transactions`.
    """
    valid = F.col("reason").isNull()
    return (validated.groupBy("batch_date")
            .agg(F.count_if(valid).alias("valid_rows"),
                 F.max(F.when(valid, F.col("trans_date"))).alias("max_trans_date")))


def batch_calendar(batch_dates: DataFrame, high_watermarks: DataFrame) -> DataFrame:
    """Every batch day with its watermark before and after the day's load.

    ``batch_dates`` holds the distinct days of all delivered files. Columns:
    batch_date, is_first, has_transactions, watermark_before, watermark_after,
    previous_batch_date, valid_rows.
    """
    days = batch_dates.select("batch_date").where(F.col("batch_date").isNotNull()).distinct()
    cal = days.join(high_watermarks, "batch_date", "left")
    w = Window.orderBy("batch_date")
    return cal.select(
        "batch_date",
        (F.row_number().over(w) == 1).alias("is_first"),
        F.col("valid_rows").isNotNull().alias("has_transactions"),
        F.max("max_trans_date").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("watermark_before"),
        F.max("max_trans_date").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("watermark_after"),
        F.lag("batch_date").over(w).alias("previous_batch_date"),
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
    )


def watermark_history(calendar: DataFrame) -> DataFrame:
    """One row per transactions file: the cut-off before the day and the value stored after it."""
    return (calendar.where("has_transactions")
            .select("batch_date", "watermark_before", "watermark_after"))


def batch_time(calendar: DataFrame) -> DataFrame:
    """Audit time of each batch: midnight of the first day, else the watermark stored after the day."""
    return calendar.select(
        "batch_date", "is_first",
        F.when(F.col("is_first"), F.col("batch_date").cast("timestamp_ntz"))
        .otherwise(F.col("watermark_after")).alias("batch_time"))
