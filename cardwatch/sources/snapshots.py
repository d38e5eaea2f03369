"""The daily terminals snapshots and cumulative blacklist files as typed rows.

Rows keep their text exactly as delivered (no trimming or case change) and
are tagged with the batch day read from the file name. Workbooks themselves
are unpacked by :mod:`cardwatch.sources.workbooks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.functions import batch_date_of


def parse_terminal_snapshots(raw: DataFrame) -> DataFrame:
    return raw.select(batch_date_of("source_file").alias("batch_date"), "terminal_id", "terminal_type",
                      "terminal_city", "terminal_address")


def parse_blacklist_files(raw: DataFrame) -> DataFrame:
    return raw.select(batch_date_of("source_file").alias("batch_date"), "passport_num", "entry_dt")
