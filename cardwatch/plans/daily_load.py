"""The daily warehouse load: first load, incremental loads, all days, restarts.

One day's load, in order:

1. skip the day if all its files are already in the ledger;
2. read the watermark stored by earlier days;
3. stage the day's files and the bank extracts (staging is overwritten);
4. quarantine invalid transaction rows;
5. append facts newer than the watermark and blacklist passports not listed before;
6. insert dimension keys that no other day holds, with audit stamps;
7. store the new watermark (never lower than the old one), after the facts;
8. bring the report up to date, keep it for the day with what it changed, and export it as CSV;
9. record the consumed files in the ledger.

A file that arrives after its day was loaded has the day loaded again. Tables fed by files that are no longer
delivered keep their rows, later days keep what they stored, and their reports are updated anew.

Every write replaces only the day's own ``batch_date`` partition, also by nothing (or, for
staging, the whole table), and stored state is read
from other days' partitions, so a day stopped at any point can simply
be run again. Independent writes of one step run as concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions import midnight
from cardwatch.operators import mart, rules
from cardwatch.operators.dimensions import insert_new_keys, terminal_cities
from cardwatch.plans.changes import ChangedDimensions
from cardwatch.plans.upkeep import store_operations, update_report
from cardwatch.plans.warehouse import Warehouse, newest_watermark
from cardwatch.session import new_run_dir
from cardwatch.sinks.tables import (export_name, export_report_csv, overwrite_table, replace_day, run_together,
                                    write_batch_partition)
from cardwatch.sources import bank, snapshots, transactions
from cardwatch.sources.batches import FILE_PREFIXES, batches_from_listing, discover_daily_batches, list_landed_files
from cardwatch.sources.tables import read_table, table_path
from cardwatch.sources.workbooks import sheet_table

ONE_DAY = dt.timedelta(days=1)
STEPS = ("staged", "quarantined", "facts", "dimensions", "watermark", "report", "ledger")


@dataclass(frozen=True)
class Batch:
    batch_date: dt.date
    transactions_file: str | None
    terminals_file: str | None
    blacklist_file: str | None

    def files(self) -> list[tuple[str, str]]:
        pairs = [(self.transactions_file, "transactions"), (self.terminals_file, "terminals"),
                 (self.blacklist_file, "blacklist")]
        return [(f, k) for f, k in pairs if f is not None]


class LoadInterrupted(RuntimeError):
    """Raised by a step hook to stop a load part-way (used to exercise restarts)."""


class TableFeeds:
    """Daily files taken from the raw input tables, where each row carries its ``source_file``.

    The filter on ``source_file`` reaches the Parquet scan, so a day's load
    reads only that day's row groups where the layout allows it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._by_day: dict[dt.date, Batch] = {}
        self._table_schemas: dict[str, StructType] = {}

    def _table(self, name: str) -> DataFrame:
        """A table with the files it has now; its schema is looked up once."""
        if name not in self._table_schemas:
            self._table_schemas[name] = read_table(self.spark, self.root, name).schema
        return self.spark.read.schema(self._table_schemas[name]).parquet(table_path(self.root, name))

    def _file(self, table: str, name: str | None) -> DataFrame:
        df = self._table(table)
        return df.where(F.col("source_file") == F.lit(name)) if name else df.limit(0)

    def transactions(self, name: str | None) -> DataFrame:
        return self._file("card_transactions", name)

    def terminals(self, name: str | None) -> DataFrame:
        return self._file("terminal_snapshots", name)

    def blacklist(self, name: str | None) -> DataFrame:
        return self._file("passport_blacklist", name)

    def clients(self) -> DataFrame:
        return self._table("bank_clients")

    def accounts(self) -> DataFrame:
        return self._table("bank_accounts")

    def cards(self) -> DataFrame:
        return self._table("bank_cards")

    def file_name(self, kind: str, day: dt.date) -> str | None:
        """The file of ``kind`` (transactions, terminals or blacklist) delivered for ``day``."""
        if day not in self._by_day:
            # The day may have been delivered since the files were last listed.
            self._by_day = {b.batch_date: b for b in self.batches()}
        if day not in self._by_day:
            raise FileNotFoundError(f"no files were delivered for {day}")
        return getattr(self._by_day[day], f"{kind}_file")

    def batches(self) -> list[Batch]:
        """Delivered days in date order (one small row per day reaches the driver)."""
        b = discover_daily_batches(self._table("card_transactions"), self._table("terminal_snapshots"),
                                   self._table("passport_blacklist"))
        rows = b.where(F.col("batch_date").isNotNull()).orderBy("batch_date").collect()
        return [Batch(r.batch_date, r.transactions_file, r.terminals_file, r.blacklist_file) for r in rows]


class LandingFeeds(TableFeeds):
    """Daily files whole, as a landing folder or a table of files holds them: text files and workbooks.

    ``files`` has a path and the content of each file. They are unpacked once, one partition per file name, so each
    day's load reads only its own rows. The bank tables are read from ``root``. The unpacked rows are kept in
    ``folder``, a new run folder by default; feeds over an earlier folder hold its files too.
    """

    TABLES = {
        "transactions": ("card_transactions", transactions.unpack_transactions),
        "terminals": ("terminal_snapshots", partial(sheet_table, sheet="terminals")),
        "blacklist": ("passport_blacklist", partial(sheet_table, sheet="blacklist")),
    }

    LISTING = "file_name string, kind string, batch_date date"

    def __init__(self, spark: SparkSession, files: DataFrame | None, root: str, folder: str | None = None):
        super().__init__(spark, root)
        self._unpacked = folder or new_run_dir(spark, "unpacked")
        none = spark.createDataFrame([], "path string, content binary")
        self._schemas = {table: unpack(none).schema for table, unpack in self.TABLES.values()}
        if files is not None:
            self.take_in(files, 0)

    def take_in(self, files: DataFrame, delivery: int) -> dt.date | None:
        """Unpack more files, in place of what came under the same number before; returns their earliest day."""
        for kind, (table, unpack) in self.TABLES.items():
            rows = unpack(files.where(F.substring_index("path", "/", -1).startswith(FILE_PREFIXES[kind])))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source_file").parquet(
                f"{self._unpacked}/{table}/delivery={delivery}")
        listing = f"{self._unpacked}/files/delivery={delivery}"
        overwrite_table(list_landed_files(files), listing)
        return self.spark.read.schema(self.LISTING).parquet(listing).agg(F.min("batch_date")).first()[0]

    def _file(self, table: str, name: str | None) -> DataFrame:
        rows = self.spark.read.schema(self._schemas[table]).parquet(f"{self._unpacked}/{table}")
        return rows.where(F.col("source_file") == F.lit(name)).select(self._schemas[table].names)

    def batches(self) -> list[Batch]:
        listing = self.spark.read.schema(self.LISTING).parquet(f"{self._unpacked}/files").drop("delivery").distinct()
        rows = batches_from_listing(listing).orderBy("batch_date").collect()
        return [Batch(r.batch_date, r.transactions_file, r.terminals_file, r.blacklist_file) for r in rows]


def _tag(df: DataFrame, day: dt.date) -> DataFrame:
    return df.withColumn("batch_date", F.lit(day).cast("date"))


def listed_passports(wh: Warehouse, day: dt.date) -> DataFrame:
    """Passports on the blacklist by the end of a day, with the day each was first stored."""
    return (wh.upto("fact_passport_blacklist", day).groupBy("passport_num")
            .agg(F.min("batch_date").alias("listed_on")))


def write_report(wh: Warehouse, day: dt.date, watermark: dt.datetime, rule_set: tuple[int, ...], alerts: bool,
                 changes: ChangedDimensions | None = None, publish: bool = True) -> str:
    """Update the day's report, export it and, with ``publish``, make it the current one; returns the export's path."""
    exported = {}

    def export():
        exported["path"] = export_report_csv(wh.day("rep_fraud_daily", day), wh.path("exports"), export_name(watermark))

    writes = [export]
    if publish:
        writes.append(lambda: wh.replace_report(wh.day("rep_fraud_daily", day)))
    if alerts:
        writes.append(lambda: write_batch_partition(document_alerts(wh, day), wh.path("alerts_documents")))
    if changes:
        changes.rebuild_report(rule_set)
        run_together(*writes)
    else:
        update_report(wh, day, rule_set, *writes)
    return exported["path"]


def run_daily_load(spark: SparkSession, wh: Warehouse, feeds, batch: Batch, first: bool, **options) -> dict:
    """Load one day. Returns a summary dict; ``skipped`` is true when the ledger already has all its files.

    ``options`` are those of :func:`take_in_day`.
    """
    return take_in_day(spark, wh, feeds, batch, first, **options)()


def take_in_day(spark: SparkSession, wh: Warehouse, feeds, batch: Batch, first: bool,
                on_step: Callable[[str, dt.date], None] | None = None,
                transactions_raw: DataFrame | None = None, alerts: bool = False,
                rule_set: tuple[int, ...] = (1, 2), until: dt.date | None = None,
                carry_changes: bool = False, publish: bool = True) -> Callable[[], dict]:
    """Load one day up to its watermark. Returns what is left to do: its report and its ledger entry.

    ``transactions_raw`` replaces the feed's transactions file (a streaming
    micro-batch passes its rows here). ``alerts`` also writes the day's
    per-operation alerts for rules 1 and 2 with the blacklist known that day.
    The report covers the rules of ``rule_set``. Reports of later days that are already loaded are rebuilt up to
    ``until``, a day whose own load follows and rebuilds the rest. ``carry_changes`` keeps dimensions as snapshots with
    changed and deleted rows, and refuses values that are too long; a warehouse is loaded with it from the first day or never.
    Without ``publish`` the current report stays as it is.
    """
    day = batch.batch_date
    hook = on_step or (lambda step, d: None)
    ledger = wh.read("meta_ledger").collect()
    if {name for name, _ in batch.files()} <= {r.file_name for r in ledger}:
        return lambda: {"batch_date": day, "skipped": True}
    later = sorted({r.batch_date for r in ledger if r.batch_date > day})
    # Later days that are not in the ledger are still to be loaded; what they hold doesn't count.
    other_days = wh.besides if later else wh.before
    # What an earlier load of the day took from a file that is no longer delivered stays.
    kept = {r.kind for r in ledger if r.batch_date == day} - {kind for _, kind in batch.files()}

    def replace(name: str, kind: str | None, rows: DataFrame) -> None:
        if kind not in kept:
            replace_day(rows, wh.path(name), day)

    watermarks = wh.watermarks()
    wm_before = None if first else newest_watermark(watermarks, day)

    # 3. stage
    raw_tx = transactions_raw if transactions_raw is not None else feeds.transactions(batch.transactions_file)
    staged = {
        "stg_transactions": transactions.validate_transactions(raw_tx),
        "stg_terminals": snapshots.parse_terminal_snapshots(feeds.terminals(batch.terminals_file)).drop("batch_date"),
        "stg_blacklist": snapshots.parse_blacklist_files(feeds.blacklist(batch.blacklist_file)).select(
            "passport_num", "entry_dt"),
        "stg_clients": bank.stage_clients(feeds.clients()),
        "stg_accounts": bank.stage_accounts(feeds.accounts()),
        "stg_cards": bank.stage_cards(feeds.cards()),
    }
    changes = ChangedDimensions(wh, day, wh.day_before(day)) if carry_changes else None
    if changes:
        staged = changes.accepted(staged)
    stored = {}
    run_together(*[lambda name=name: stored.update({name: overwrite_table(staged[name], wh.path(name))}) for name in staged])
    hook("staged", day)
    stg = stored["stg_transactions"]

    # 4. quarantine, and the day's newest valid time
    quarantine = stg.where(F.col("reason").isNotNull()).select("source_file", "trans_id", "transaction_date",
                                                               "amount", "reason")
    found = {}

    def newest():
        # The time of an operation that is only too long still counts.
        found["max"] = stg.where("reason IS NULL OR reason = 'too_long'").agg(F.max("trans_date")).first()[0]

    # 5. facts
    valid = stg.where(F.col("reason").isNull())
    if not first and wm_before is not None:
        valid = valid.where(F.col("trans_date") > F.lit(wm_before))
    facts = valid.select(*[c for c in transactions.TYPED_COLUMNS[1:] if c != "batch_date"])
    if later:
        # Later files may have repeated the day's operations while it lacked them.
        facts = facts.exceptAll(wh.read("fact_transactions").where(F.col("batch_date") > F.lit(day)).select(facts.columns))
    bl = stored["stg_blacklist"]
    if not first:
        newer = F.col("entry_dt").isNotNull()
        if wm_before is not None:
            newer = newer & (midnight("entry_dt") > F.lit(wm_before))
        bl = bl.where(newer)
    new_passports = bl.join(other_days("fact_passport_blacklist", day).select("passport_num").distinct(),
                            "passport_num", "left_anti")
    # The facts depend on the old watermark only, so nothing here waits for the new one.
    run_together(lambda: replace("stg_quarantine", "transactions", quarantine), newest,
                 lambda: replace("fact_transactions", "transactions", facts),
                 lambda: replace("fact_passport_blacklist", "blacklist", new_passports.select("passport_num", "entry_dt")))
    # Without transactions the day keeps the watermark of an earlier load.
    day_max = found["max"] or newest_watermark(watermarks, day + ONE_DAY)
    wm_after = max(w for w in (wm_before, day_max) if w is not None)
    hook("quarantined", day)
    hook("facts", day)

    # 6. dimensions
    batch_time = F.lit(dt.datetime.combine(day, dt.time()) if first else wm_after).cast("timestamp_ntz")
    specs = [("dim_terminals", "stg_terminals", "terminal_id", True),
             ("dim_clients", "stg_clients", "client_id", True),
             ("dim_accounts", "stg_accounts", "account_num", True),
             ("dim_cards", "stg_cards", "card_num", False)]

    def load_dim(dim_name, stg_name, key, stamps):
        stage = stored[stg_name]
        new = insert_new_keys(other_days(dim_name, day), stage, key, stage.columns, batch_time if stamps else None)
        replace(dim_name, "terminals" if dim_name == "dim_terminals" else None, new)

    if changes:
        changes.write_snapshots(batch_time, "terminals" not in kept and batch.terminals_file is not None)
    else:
        run_together(lambda: store_operations(wh, day), *[lambda s=s: load_dim(*s) for s in specs])
    hook("dimensions", day)

    # 7. watermark, after the facts
    wh.write_day_rows("meta_watermark", day, [(wm_before, wm_after)])
    hook("watermark", day)

    def finish() -> dict:
        # 8. report, archive and export
        exported = write_report(wh, day, wm_after, rule_set, alerts, changes, publish)
        for date in later:
            if until is None or date < until:
                write_report(wh, date, wh.stored_watermark(date + ONE_DAY), rule_set, alerts,
                             ChangedDimensions(wh, date, None) if carry_changes else None, publish)
        hook("report", day)

        # 9. ledger
        files = {r.file_name: r.kind for r in ledger if r.batch_date == day} | dict(batch.files())
        wh.write_day_rows("meta_ledger", day, list(files.items()))
        hook("ledger", day)
        return {"batch_date": day, "skipped": False, "watermark_before": wm_before, "watermark_after": wm_after,
                "export": exported}

    return finish


def document_alerts(wh: Warehouse, day: dt.date) -> DataFrame:
    """Alerts for rules 1 and 2 on the day's new facts, with the blacklist known by the end of that day."""
    holders = mart.card_holders(wh.upto("dim_clients", day), wh.upto("dim_accounts", day), wh.upto("dim_cards", day))
    cities = terminal_cities(wh.upto("dim_terminals", day))
    day_facts = wh.read("fact_transactions").where(F.col("batch_date") == F.lit(day))
    marked = rules.mark_blacklisted(holders, listed_passports(wh, day))
    flagged = rules.flag_operations(mart.transaction_mart(marked, day_facts, cities))
    f = flagged.withColumn("event_type", rules.document_event_type()).where(F.col("event_type").isNotNull())
    return _tag(f.select("trans_id", "trans_date", "passport_num", "card_num", "event_type"), day)


def run_all_days(spark: SparkSession, wh: Warehouse, feeds, on_step=None, alerts: bool = False,
                 rule_set: tuple[int, ...] = (1, 2), carry_changes: bool = False, batches: list[Batch] | None = None,
                 publish: bool = True) -> list[dict]:
    """Initialise the warehouse if needed, then load every delivered day, or those of ``batches``, in date order.

    A day's report needs nothing of the next day, which is taken in meanwhile. After a stop, what a day without a ledger
    entry holds doesn't count and is replaced. Where days have left anything before, or with ``on_step``, one day ends before
    the next begins, as a folder must not be replaced while another day's load lists it.
    """
    wh.init()
    batches, consumed = feeds.batches() if batches is None else batches, wh.consumed_files()
    waiting = [b.batch_date for b in batches if not {name for name, _ in b.files()} <= consumed]
    start = wh.read("meta_ledger").agg(F.min("batch_date")).first()[0]
    overlap = on_step is None and len(waiting) > 1 and not any(wh.holds_day(day) for day in waiting)
    out = []
    with ThreadPoolExecutor(max_workers=1) as reports:
        for i, batch in enumerate(batches):
            day = batch.batch_date
            # Days loaded earlier may have left the folder.
            first = i == 0 and (start is None or day <= start)
            finish = take_in_day(spark, wh, feeds, batch, first=first, on_step=on_step, alerts=alerts,
                                 rule_set=rule_set, until=min((d for d in waiting if d > day), default=None),
                                 carry_changes=carry_changes, publish=publish)
            if out:
                out[-1].result()
            out.append(reports.submit(finish))
            if not overlap:
                out[-1].result()
        return [report.result() for report in out]


def missing_files(wh: Warehouse) -> DataFrame:
    """Per loaded day: the kinds of file that it lacked."""
    kinds = F.array(*[F.lit(kind) for kind in FILE_PREFIXES])
    return wh.read("meta_ledger").groupBy("batch_date").agg(
        F.array_except(kinds, F.collect_set("kind")).alias("missing"))


def load_summary(wh: Warehouse) -> DataFrame:
    """Per loaded day: facts, passports and terminals added, the watermark and the report size."""
    def counted(name, alias):
        return wh.read(name).groupBy("batch_date").agg(F.count(F.lit(1)).alias(alias))

    days = wh.read("meta_ledger").select("batch_date").distinct()
    wm = wh.read("meta_watermark").select("batch_date", F.col("watermark_after").alias("watermark"))
    out = (days.join(counted("fact_transactions", "facts_added"), "batch_date", "left")
           .join(counted("fact_passport_blacklist", "passports_added"), "batch_date", "left")
           .join(counted("dim_terminals", "terminals_added"), "batch_date", "left")
           .join(wm, "batch_date", "left")
           .join(counted("rep_fraud_daily", "report_rows"), "batch_date", "left"))
    cols = ["facts_added", "passports_added", "terminals_added"]
    return out.select("batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
                      "watermark", F.coalesce(F.col("report_rows"), F.lit(0)).cast("bigint").alias("report_rows"))

