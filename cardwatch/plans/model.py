"""The warehouse model over a folder of raw input tables.

``FraudModel(spark, root)`` reads the six raw tables under ``root`` and
exposes every derived table as a lazy DataFrame: parsed operations, the
watermark calendar, the fact tables, the dimensions, the mart, the rule
flags, the operation sequence and the reports. Nothing is computed until a
caller runs an action, and Catalyst prunes each plan to the columns and
tables it needs.

The whole-history tables here equal what the day-by-day warehouse load in
:mod:`cardwatch.plans.daily_load` leaves after the last day.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions import FAR_FUTURE
from cardwatch.operators import dimensions, facts, mart, report, rules, watermark
from cardwatch.operators.sequence import segments_for
from cardwatch.session import new_run_dir
from cardwatch.sources import snapshots, transactions
from cardwatch.sources.batches import discover_daily_batches
from cardwatch.sources.tables import read_table

#: What the four rules and their findings need of a flagged operation.
CHECKED_COLUMNS = (*rules.HOLDER_COLUMNS, *rules.SEQUENCE_GROUP, *rules.SEQUENCE_ORDER, "oper_result", "account_expired",
                   "expired", "blacklisted")


class FraudModel:
    """Derived tables of the card-fraud warehouse, built from one input folder."""

    def __init__(self, spark: SparkSession, root: str, until: str | None = None):
        self.spark = spark
        self.root = root
        self.until = until  # optional last batch day (yyyy-MM-dd): load only files up to it

    # --- raw feeds ---------------------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _upto(self, df: DataFrame) -> DataFrame:
        if self.until is None:
            return df
        return df.where(F.col("batch_date") <= F.lit(self.until).cast("date"))

    @cached_property
    def validated(self) -> DataFrame:
        return self._upto(transactions.validate_transactions(self.raw("card_transactions")))

    @cached_property
    def parsed(self) -> DataFrame:
        return self.validated.where(F.col("reason").isNull()).select(*transactions.TYPED_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        return (self.validated.where(F.col("reason").isNotNull())
                .select("source_file", "trans_id", "transaction_date", "amount", "reason"))

    @cached_property
    def terminal_rows(self) -> DataFrame:
        return self._upto(snapshots.parse_terminal_snapshots(self.raw("terminal_snapshots")))

    @cached_property
    def blacklist_rows(self) -> DataFrame:
        return self._upto(snapshots.parse_blacklist_files(self.raw("passport_blacklist")))

    @cached_property
    def clients(self) -> DataFrame:
        return self.raw("bank_clients")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.raw("bank_accounts")

    @cached_property
    def cards(self) -> DataFrame:
        return self.raw("bank_cards")

    # --- batches and watermark -----------------------------------------------------------------------
    @cached_property
    def batches(self) -> DataFrame:
        b = discover_daily_batches(self.raw("card_transactions"), self.raw("terminal_snapshots"),
                                   self.raw("passport_blacklist"))
        return self._upto(b)

    @cached_property
    def high_watermarks(self) -> DataFrame:
        return watermark.batch_high_watermarks(self.validated)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per delivered day, computed once, so the tables built on it don't scan the files again."""
        return self.spark.createDataFrame(*self._days)

    @cached_property
    def _days(self) -> tuple[list, StructType]:
        days = watermark.batch_calendar(self.batches.select("batch_date"), self.high_watermarks)
        return days.collect(), days.schema

    @cached_property
    def segments(self) -> int:
        """How many parts the operations are dealt into where they are sorted."""
        return segments_for(self.spark, sum(day.valid_rows for day in self._days[0]))

    @cached_property
    def watermark_history(self) -> DataFrame:
        return watermark.watermark_history(self.calendar)

    @cached_property
    def batch_times(self) -> DataFrame:
        return watermark.batch_time(self.calendar)

    @cached_property
    def first_batch_date(self):
        return self.batches.agg(F.min("batch_date")).first()[0]

    # --- facts ----------------------------------------------------------------------------------------
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(self.parsed, self.calendar)

    @cached_property
    def late_transactions(self) -> DataFrame:
        return facts.late_transactions(self.parsed, self.calendar)

    @cached_property
    def fact_passport_blacklist(self) -> DataFrame:
        return facts.accumulate_blacklist(self.blacklist_rows, self.calendar)

    @cached_property
    def listed(self) -> DataFrame:
        return facts.listed_passports(self.fact_passport_blacklist)

    # --- dimensions -------------------------------------------------------------------------------------
    @cached_property
    def terminals_insert_only(self) -> DataFrame:
        return dimensions.insert_only_history(self.terminal_rows, "terminal_id", self.batch_times)

    @cached_property
    def terminal_cities(self) -> DataFrame:
        return dimensions.terminal_cities(self.terminals_insert_only)

    def bank_dimension(self, name: str) -> DataFrame:
        """Clients or accounts dimension after all days: every key of the full extract, stamped at day one."""
        src = {"clients": self.clients, "accounts": self.accounts}[name]
        cols = [c for c in src.columns if c not in ("create_dt", "update_dt")]
        first = self.first_batch_date
        return src.select(*cols, F.lit(first).cast("timestamp_ntz").alias("create_dt"),
                          F.lit(FAR_FUTURE).cast("timestamp_ntz").alias("update_dt"))

    # --- mart and rules ---------------------------------------------------------------------------------
    @cached_property
    def holders(self) -> DataFrame:
        return mart.card_holders(self.clients, self.accounts, self.cards)

    def mart(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return mart.transaction_mart(self.holders, self.fact_transactions, self.terminal_cities, keep)

    @cached_property
    def transaction_mart(self) -> DataFrame:
        return self.mart()

    def flagged(self, keep: tuple[str, ...] = (), operations: DataFrame | None = None) -> DataFrame:
        """The mart with the flags of rules 1 and 2, over the facts or other ``operations``."""
        marked = rules.mark_blacklisted(self.holders, self.listed)
        operations = self.fact_transactions if operations is None else operations
        return rules.flag_operations(mart.transaction_mart(marked, operations, self.terminal_cities, keep))

    @cached_property
    def collapsed(self) -> DataFrame:
        # Operations are many more than card holders; a hash join needn't sort them.
        operations = mart.transaction_mart(self.holders.hint("shuffle_hash"), self.fact_transactions, self.terminal_cities)
        return rules.collapse_operations(operations, self.segments)

    @cached_property
    def sequence(self) -> DataFrame:
        """The operation sequence, without the names and numbers of the cards' holders."""
        return rules.card_operation_sequence(self.collapsed.drop(*rules.HOLDER_COLUMNS), num_segments=self.segments)

    @cached_property
    def fraud_report(self) -> DataFrame:
        return report.fraud_report(self.flagged())

    def checked_operations(self, holders: bool = True) -> tuple[DataFrame, DataFrame]:
        """The flagged mart, written once, and the operation sequence built on it, with or without the cards' holders."""
        path = f"{new_run_dir(self.spark, 'mart')}/flagged"
        self.flagged().select(*CHECKED_COLUMNS).write.parquet(path)
        flagged = self.spark.read.parquet(path)
        operations = rules.collapse_operations(flagged, self.segments)
        if not holders:
            operations = operations.drop(*rules.HOLDER_COLUMNS)
        return flagged, rules.card_operation_sequence(operations, num_segments=self.segments)

    @cached_property
    def fraud_report_all_rules(self) -> DataFrame:
        return report.fraud_report(*self.checked_operations(), rules=(1, 2, 3, 4))

    @cached_property
    def daily_report_archive(self) -> DataFrame:
        return report.daily_report_archive(self.flagged(("batch_date",)), self.calendar)
