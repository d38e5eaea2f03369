"""The warehouse: table layout, creation and reads of prior state.

A warehouse is a folder of Parquet tables. Tables written per batch are
partitioned by ``batch_date``; staging tables are
overwritten whole. The current report is written apart and then
put in place in a single step. A day's load never reads the partitions that it writes
itself, so a day that is run again after a stop sees exactly the inputs of
its first run and rewrites the same output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas

#: Tables written one ``batch_date`` partition at a time.
PARTITIONED = ("stg_quarantine", "meta_watermark", "fact_transactions", "fact_passport_blacklist",
               "dim_terminals", "dim_cards", "dim_accounts", "dim_clients", "meta_ledger", "rep_fraud_daily",
               "alerts_documents", "card_operations", "card_states", "unplaced_cards", "rep_fraud_changes",
               "snap_terminals", "snap_clients", "snap_accounts", "snap_cards", "stg_refused", "hist_clients", "hist_accounts")

#: The watermark seed, older than any operation.
SEED_DATE = dt.date(1900, 1, 1)

EXTRA_TABLES = {
    "meta_reports": schemas.struct(("number", T.LongType()), ("folder", schemas.S)),
    "rep_fraud_daily": schemas.struct(("batch_date", schemas.D), *[(f.name, f.dataType) for f in schemas.REPORT.fields]),
    "rep_fraud_changes": schemas.struct(("change", schemas.S), *[(f.name, f.dataType) for f in schemas.REPORT.fields]),
    "card_operations": schemas.struct(*[(f.name, f.dataType) for f in schemas.STG_TRANSACTIONS.fields],
                                      ("card_key", schemas.S), ("bucket", T.IntegerType())),
    "card_states": schemas.struct(("card_num", schemas.S), ("passport_num", schemas.S), ("fio", schemas.S),
                                  ("phone", schemas.S), ("trans_date", schemas.TS), ("amt", schemas.AMT),
                                  ("terminal_city", schemas.S), ("last_valid", schemas.TS)),
    "unplaced_cards": schemas.struct(("terminal", schemas.S), ("card_key", schemas.S)),
    **{name: schemas.struct(*[(f.name, f.dataType) for f in columns.fields if f.name not in dict(schemas.AUDIT)],
                            *schemas.AUDIT, ("deleted", T.BooleanType()))
       for name, columns in (("snap_terminals", schemas.DIM_TERMINALS), ("snap_clients", schemas.DIM_CLIENTS),
                             ("snap_accounts", schemas.DIM_ACCOUNTS), ("snap_cards", schemas.DIM_CARDS))},
    "hist_clients": schemas.STG_CLIENTS,
    "hist_accounts": schemas.STG_ACCOUNTS,
    "stg_refused": schemas.struct(("table_name", schemas.S), ("column_name", schemas.S), ("content", schemas.S)),
    "alerts_documents": schemas.struct(("batch_date", schemas.D), ("trans_id", schemas.S), ("trans_date", schemas.TS),
                                       ("passport_num", schemas.S), ("card_num", schemas.S), ("event_type", schemas.S)),
}


def _with_batch(schema):
    names = schema.fieldNames()
    if "batch_date" in names:
        return schema
    return schemas.struct(*[(f.name, f.dataType) for f in schema.fields], ("batch_date", schemas.D))


def few_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A handful of rows of text, numbers, dates and times as one partition, made without Python workers."""
    def row(values):
        # As text, a time keeps its wall clock in any time zone.
        return F.struct(*[F.lit(None if value is None else str(value)).cast(field.dataType).alias(field.name)
                          for field, value in zip(schema.fields, values, strict=True)])

    one = spark.range(0, 1, 1, 1)
    if not rows:
        return one.select(row([None] * len(schema.fields)).alias("row")).select("row.*").limit(0)
    return one.select(F.inline(F.array(*[row(values) for values in rows])))


def newest_watermark(watermarks: dict[dt.date, dt.datetime], batch_date: dt.date) -> dt.datetime | None:
    """The newest watermark of the days before ``batch_date``."""
    return max((mark for day, mark in watermarks.items() if day < batch_date and mark is not None), default=None)


class Warehouse:
    """Paths and typed reads of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str):
        base = schemas.WAREHOUSE_TABLES.get(name) or EXTRA_TABLES[name]
        return _with_batch(base) if name in PARTITIONED else base

    def read(self, name: str) -> DataFrame:
        folder = (self._last_report() or {}).get("folder", name) if name == "rep_fraud" else name
        return self.spark.read.schema(self.schema(name)).parquet(self.path(folder))

    # --- the current report -----------------------------------------------------------------------
    def _last_report(self) -> dict | None:
        last = self.read("meta_reports").orderBy(F.desc("number")).first()
        return last and last.asDict()

    def replace_report(self, rows: DataFrame) -> None:
        """Make ``rows`` the current report.

        They are written to a folder of their own, which one appended row then names. Until that row is there, readers
        get the old report, also when the write is stopped; those that are reading it can finish.
        """
        folder = f"rep_fraud_{uuid.uuid4().hex}"
        rows.write.parquet(self.path(folder))
        number = (self._last_report() or {"number": 0})["number"] + 1
        few_rows(self.spark, [(number, folder)], self.schema("meta_reports")).write.mode("append").parquet(
            self.path("meta_reports"))

    def day(self, name: str, batch_date) -> DataFrame:
        """What one loaded day wrote, without its date; no other day's folder is listed. Without a day: no rows."""
        columns = T.StructType([field for field in self.schema(name).fields if field.name != "batch_date"])
        if batch_date is None:
            return few_rows(self.spark, [], columns)
        return self.spark.read.schema(columns).parquet(f"{self.path(name)}/batch_date={batch_date}")

    def holds_day(self, batch_date) -> bool:
        """Whether any table has a folder for the day, be it from a load that was stopped."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        store = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return any(store.exists(path(f"{self.path(name)}/batch_date={batch_date}")) for name in PARTITIONED)

    def before(self, name: str, batch_date) -> DataFrame:
        """Rows written by days before ``batch_date`` (the state a day's load builds on)."""
        return self.read(name).where(F.col("batch_date") < F.lit(batch_date))

    def besides(self, name: str, batch_date) -> DataFrame:
        """Rows written by all other days; later ones exist where a day's files arrived late."""
        return self.read(name).where(F.col("batch_date") != F.lit(batch_date))

    def upto(self, name: str, batch_date) -> DataFrame:
        return self.read(name).where(F.col("batch_date") <= F.lit(batch_date))

    # --- creation ---------------------------------------------------------------------------------
    def init(self) -> None:
        """Create every table empty with its fixed schema and seed the watermark.

        A missing table is created and an existing one left untouched, so this is safe to run on every load.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        store = hadoop(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

        def create(name):
            if name in PARTITIONED:
                # Without a day there is nothing to write but the folder.
                store.mkdirs(hadoop(self.path(name)))
            else:
                few_rows(self.spark, [], self.schema(name)).write.mode("append").parquet(self.path(name))

        with ThreadPoolExecutor(max_workers=8) as pool:
            for f in [pool.submit(create, n) for n in [*schemas.WAREHOUSE_TABLES, *EXTRA_TABLES]]:
                f.result()
        self.write_day_rows("meta_watermark", SEED_DATE, [(None, dt.datetime(1900, 1, 1))])

    def write_day_rows(self, name: str, day: dt.date, rows: list[tuple]) -> None:
        """Replace a day's partition of a small table by a few rows, given without their date."""
        columns = T.StructType([field for field in self.schema(name).fields if field.name != "batch_date"])
        few_rows(self.spark, rows, columns).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path(name)}/batch_date={day}")

    # --- small state read on the driver -----------------------------------------------------------
    def watermarks(self) -> dict[dt.date, dt.datetime]:
        """The watermark stored by each day, the seed included."""
        return {r.batch_date: r.watermark_after for r in self.read("meta_watermark").collect()}

    def day_before(self, batch_date) -> dt.date | None:
        """The last loaded day before ``batch_date``."""
        return max((day for day in self.watermarks() if SEED_DATE < day < batch_date), default=None)

    def stored_watermark(self, batch_date):
        """The watermark stored by the days before ``batch_date`` (the seed when none)."""
        return newest_watermark(self.watermarks(), batch_date)

    def consumed_files(self) -> set[str]:
        """Names in the ledger of consumed input files (three per day)."""
        return {r[0] for r in self.read("meta_ledger").select("file_name").distinct().collect()}
