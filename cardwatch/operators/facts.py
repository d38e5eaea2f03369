"""Append-only fact tables: transactions and the passport blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import midnight

FACT_COLUMNS = ("batch_date", "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                "terminal")


def _cutoffs(calendar: DataFrame) -> DataFrame:
    # One row per batch day, so broadcasting it is bounded by the number of days delivered.
    return F.broadcast(calendar.select("batch_date", "is_first", "watermark_before"))


def keep_after_watermark(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach ``keep``: the first day is kept whole, later rows only when newer than the watermark.

    A missing watermark on a later day (no valid rows delivered yet) keeps
    everything, like the seed value of an empty warehouse.
    """
    wm = F.col("watermark_before")
    keep = F.col("is_first") | wm.isNull() | (F.col("trans_date") > wm)
    return parsed.join(_cutoffs(calendar), "batch_date").withColumn("keep", keep)


def fact_transactions(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Typed operations newer than each day's watermark; repeats are not removed."""
    return keep_after_watermark(parsed, calendar).where("keep").select(*FACT_COLUMNS)


def late_transactions(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valid operations a later day drops because they are not newer than the watermark."""
    return (keep_after_watermark(parsed, calendar).where(~F.col("keep"))
            .select("batch_date", "trans_id", "trans_date", "card_num",
                    F.col("watermark_before").alias("watermark")))


def blacklist_candidates(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Blacklist rows a day may add: the first file whole, later ones only entries after the watermark."""
    wm = F.col("watermark_before")
    newer = F.col("entry_dt").isNotNull() & (wm.isNull() | (midnight("entry_dt") > wm))
    return (entries.join(_cutoffs(calendar), "batch_date")
            .where(F.col("is_first") | newer)
            .select("passport_num", "entry_dt", "batch_date"))


def accumulate_blacklist(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """The blacklist fact table after all days.

    A passport is added by the first day whose candidate rows contain it;
    every candidate row of that day is stored (repeats too) and later
    listings of the same passport are ignored, so its stored entry date
    stays. Passports compare as exact text.
    """
    cand = blacklist_candidates(entries, calendar)
    first = cand.groupBy("passport_num").agg(F.min("batch_date").alias("batch_date"))
    return cand.join(first, ["passport_num", "batch_date"]).select("passport_num", "entry_dt", "batch_date")


def listed_passports(blacklist_fact: DataFrame) -> DataFrame:
    """Distinct listed passports with the day each was first stored."""
    return blacklist_fact.groupBy("passport_num").agg(F.min("batch_date").alias("listed_on"),
                                                      F.min("entry_dt").alias("entry_dt"))


def dropped_blacklist_entries(entries: DataFrame, blacklist_fact: DataFrame) -> DataFrame:
    """Passports in the files that never reach the fact table (back-dated before the watermark)."""
    seen = entries.groupBy("passport_num").agg(F.min("batch_date").alias("first_file_date"),
                                               F.min("entry_dt").alias("min_entry_dt"))
    stored = blacklist_fact.select("passport_num").distinct()
    return seen.join(stored, "passport_num", "left_anti")
