"""Jobs that run the warehouse load itself and return what it left behind.

Each job loads into a fresh warehouse folder under the session's checkpoint
folder (``spark.checkpoint.dir``), so runs never share or clobber state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.jobs.warehouse_sql import WAREHOUSE_CTES
from cardwatch.operators.report import REPORT_COLUMNS
from cardwatch.plans import daily_load
from cardwatch.plans.daily_load import (LandingFeeds, LoadInterrupted, TableFeeds, load_summary, missing_files,
                                        run_all_days, run_daily_load)
from cardwatch.plans.listings import recover_listings
from cardwatch.plans.model import FraudModel
from cardwatch.plans.recovery import recover_operations
from cardwatch.plans.warehouse import PARTITIONED, Warehouse
from cardwatch.session import new_run_dir
from cardwatch.sinks.tables import export_name, export_report_csv, read_report_csv, write_batch_partition
from cardwatch.sources.tables import read_table
from cardwatch.sources.workbooks import renewed_workbooks, workbook_rows

#: Which raw table feeds each staging table.
STAGING_SOURCES = {"stg_transactions": "card_transactions", "stg_terminals": "terminal_snapshots",
                   "stg_blacklist": "passport_blacklist", "stg_clients": "bank_clients",
                   "stg_accounts": "bank_accounts", "stg_cards": "bank_cards"}


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create every warehouse table with its fixed schema, seed the watermark, and list the tables.

    One row per table: its columns, whether it is written per batch day, its
    row count after creation (the watermark holds the seed), and how many
    raw input rows feed it through staging.
    """
    wh = _warehouse(spark, "init")
    wh.init()
    feeds = {name: spark.read.parquet(f"{root.rstrip('/')}/{src}.parquet").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("table_name"), "n") for name, src in STAGING_SOURCES.items()}
    feed_rows = reduce(DataFrame.unionByName, feeds.values())
    names = list(schemas.WAREHOUSE_TABLES)
    counts = reduce(DataFrame.unionByName, [wh.read(n).agg(F.count(F.lit(1)).alias("rows"))
                                            .select(F.lit(n).alias("table_name"), "rows") for n in names])
    meta = spark.createDataFrame(
        [(n, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.schema(n).fields), n in PARTITIONED)
         for n in names], "table_name string, columns string, per_batch boolean")
    return (meta.join(counts, "table_name").join(feed_rows, "table_name", "left")
            .select("table_name", "columns", "per_batch", "rows", F.col("n").alias("feeding_rows")))


def first_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the first daily batch into an empty warehouse; return the report table after it."""
    wh = _warehouse(spark, "first-load")
    wh.init()
    feeds = TableFeeds(spark, root)
    batches = feeds.batches()
    run_daily_load(spark, wh, feeds, batches[0], first=True)
    return wh.read("rep_fraud")


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the first day and then each later day incrementally up to the last one; return the report."""
    wh = _warehouse(spark, "incremental")
    run_all_days(spark, wh, TableFeeds(spark, root))
    return wh.read("rep_fraud")


def load_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled daily job over every delivered day; summarise what each day added."""
    wh = _warehouse(spark, "all-days")
    run_all_days(spark, wh, TableFeeds(spark, root))
    return load_summary(wh)


def load_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job over whole files, text and workbooks; summarise each day and name the files it lacked.

    A day's other files are loaded when one is missing.
    """
    wh = _warehouse(spark, "landed")
    run_all_days(spark, wh, LandingFeeds(spark, read_table(spark, root, "landing_files"), root))
    return load_summary(wh).join(missing_files(wh), "batch_date").select(
        "batch_date", "missing", "facts_added", "passports_added", "terminals_added", "watermark", "report_rows")


def xlsx_workbook_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every workbook anew and return the rows read back from the new ones."""
    path = f"{new_run_dir(spark, 'workbooks')}/files"
    files = read_table(spark, root, "landing_files").where(F.col("path").endswith(".xlsx"))
    renewed_workbooks(files).write.parquet(path)
    return workbook_rows(spark.read.parquet(path))


def recover_lost_operations(spark: SparkSession, root: str) -> DataFrame:
    """Add operations that the loads dropped as late, or for their notation, to the facts; return the new report."""
    return recover_operations(FraudModel(spark, root), _warehouse(spark, "recovery"))


def recover_lost_listings(spark: SparkSession, root: str) -> DataFrame:
    """List passports that the loads missed as back-dated, undated or written differently; return the new report."""
    wh, model = _warehouse(spark, "listings"), FraudModel(spark, root)
    wh.init()
    write_batch_partition(model.fact_passport_blacklist, wh.path("fact_passport_blacklist"))
    return recover_listings(model, wh)


def maintain_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Keep the four-rule report up to date over all days; return what each day added, removed or changed."""
    wh = _warehouse(spark, "upkeep")
    run_all_days(spark, wh, TableFeeds(spark, root), rule_set=(1, 2, 3, 4))
    return wh.read("rep_fraud_changes").select("batch_date", "change", *REPORT_COLUMNS)


def load_with_dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    """Load all days so that changed and deleted dimension rows count and too long values don't; return the last report."""
    wh = _warehouse(spark, "changes")
    run_all_days(spark, wh, TableFeeds(spark, root), rule_set=(1, 2, 3, 4), carry_changes=True)
    return wh.read("rep_fraud")


def rerun_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every day with a stop part-way through each load, restart it, then run finished days again.

    Day i is stopped after step ``i mod 7`` of the load, then run again to
    the end; after each day the previous day is run once more. The tables
    left equal those of one clean run.
    """
    wh = _warehouse(spark, "rerun")
    wh.init()
    feeds = TableFeeds(spark, root)
    batches = feeds.batches()
    steps = daily_load.STEPS
    for i, batch in enumerate(batches):
        stop_at = steps[i % len(steps)]

        def stop(step, day, stop_at=stop_at):
            if step == stop_at:
                raise LoadInterrupted(f"stopped after {step} on {day}")

        try:
            run_daily_load(spark, wh, feeds, batch, first=(i == 0), on_step=stop)
        except LoadInterrupted:
            pass
        run_daily_load(spark, wh, feeds, batch, first=(i == 0))
        if i > 0:
            run_daily_load(spark, wh, feeds, batches[i - 1], first=(i == 1))
    return load_summary(wh)


def processed_files_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of consumed input files after all days are loaded."""
    wh = _warehouse(spark, "ledger")
    run_all_days(spark, wh, TableFeeds(spark, root))
    return wh.read("meta_ledger").select("file_name", "kind", "batch_date")


def export_fraud_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the rebuilt report as CSV named after the final watermark; return the file read back."""
    m = FraudModel(spark, root)
    final = m.watermark_history.agg(F.max("watermark_after")).first()[0]
    out_dir = new_run_dir(spark, "export")
    path = export_report_csv(m.fraud_report, out_dir, export_name(final))
    return read_report_csv(spark, path)


RECOVER_LOST_OPERATIONS_SQL = WAREHOUSE_CTES + r"""
, mended AS (
  SELECT batch_date, trans_id, card AS card_num, oper_type, oper_result, terminal,
         replace(regexp_replace(transaction_date, '^(\d{2})\.(\d{2})\.(\d{4})', '\3-\2-\1'), 'T', ' ') AS time_text,
         replace(amount, '.', ',') AS amount
  FROM vr WHERE reason IS NOT NULL
),
lost AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
  FROM (SELECT * FROM parsed EXCEPT ALL SELECT * FROM facts)
  UNION
  SELECT trans_id, try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), card_num, oper_type,
         TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)), oper_result, terminal
  FROM mended
  WHERE regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (amount IS NULL OR regexp_full_match(amount, '\d+(,\d{1,2})?'))
),
added AS (
  SELECT client_id, concat(last_name, ' ', first_name, ' ', patronymic) AS fio, c.passport_num, phone, trans_date,
         coalesce(trans_date > acc_valid_to::TIMESTAMP, false) AS account_expired,
         coalesce(trans_date > passport_valid_to::TIMESTAMP, false) AS expired,
         c.passport_num IN (SELECT passport_num FROM listed) AS blacklisted
  FROM lost JOIN known_cards ON card_key = trim(lost.card_num) JOIN bank_clients c USING (client_id)
  WHERE oper_type IN ('PAYMENT', 'WITHDRAW') AND trans_id NOT IN (SELECT trans_id FROM facts)
),
findings AS (
  SELECT *, CASE WHEN account_expired THEN '2' WHEN expired OR blacklisted THEN '1' END AS event_type
  FROM (SELECT passport_num, fio, phone, trans_date, account_expired, expired, blacklisted, false AS recovered FROM flagged
        UNION ALL SELECT passport_num, fio, phone, trans_date, account_expired, expired, blacklisted, true FROM added)
)
SELECT max(trans_date) AS event_dt, passport_num AS passport, max(fio) AS fio, max(phone) AS phone, event_type,
       max(trans_date) AS report_dt,
       CASE WHEN bool_and(recovered) THEN 'new'
            WHEN max(trans_date) > max(trans_date) FILTER (WHERE NOT recovered) THEN 'later' ELSE 'same' END AS change
FROM findings WHERE event_type IS NOT NULL GROUP BY passport_num, event_type
"""

RECOVER_LOST_LISTINGS_SQL = WAREHOUSE_CTES + r"""
, judged AS (
  SELECT *, NOT account_expired AND replace(passport_num, ' ', '') IN (
              SELECT replace(passport_num, ' ', '') FROM passport_blacklist WHERE passport_num IS NOT NULL) AS on_any_list,
         account_expired OR expired OR blacklisted AS found_before
  FROM flagged
)
SELECT max(trans_date) AS event_dt, passport_num AS passport, max(fio) AS fio, max(phone) AS phone,
       CASE WHEN account_expired THEN '2' ELSE '1' END AS event_type, max(trans_date) AS report_dt,
       CASE WHEN NOT bool_or(found_before) THEN 'new'
            WHEN max(trans_date) > max(trans_date) FILTER (WHERE found_before) THEN 'later' ELSE 'same' END AS change
FROM judged WHERE found_before OR on_any_list GROUP BY passport_num, account_expired
"""
