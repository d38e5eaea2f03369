"""Jobs of the loading side: parsing, watermarks, fact tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.warehouse_sql import WAREHOUSE_CTES
from cardwatch.operators import dimensions, facts
from cardwatch.operators.dimensions import TERMINAL_ATTRS
from cardwatch.plans.model import FraudModel
from cardwatch.sources import bank


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed operations from every transactions file; invalid rows are left out."""
    return FraudModel(spark, root).parsed


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions rows that fail validation, with the reason."""
    return FraudModel(spark, root).quarantine


def parse_terminal_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Terminal snapshot rows typed and tagged with the batch day."""
    return FraudModel(spark, root).terminal_rows


def parse_blacklist_files(spark: SparkSession, root: str) -> DataFrame:
    """Blacklist rows typed and tagged with the batch day."""
    return FraudModel(spark, root).blacklist_rows


def discover_daily_batches(spark: SparkSession, root: str) -> DataFrame:
    """Daily triples of transactions, terminals and blacklist files."""
    return FraudModel(spark, root).batches


def batch_high_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per transactions file: valid rows and the newest valid time."""
    return FraudModel(spark, root).high_watermarks


def watermark_history(spark: SparkSession, root: str) -> DataFrame:
    """Watermark before and after each daily load."""
    return FraudModel(spark, root).watermark_history


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions fact table after all daily batches."""
    return FraudModel(spark, root).fact_transactions


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid operations dropped because they are not newer than the watermark."""
    return FraudModel(spark, root).late_transactions


def fact_passport_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """The accumulated passport blacklist fact table."""
    return FraudModel(spark, root).fact_passport_blacklist


def dropped_blacklist_entries(spark: SparkSession, root: str) -> DataFrame:
    """Passports in the blacklist files that never reach the fact table."""
    m = FraudModel(spark, root)
    return facts.dropped_blacklist_entries(m.blacklist_rows, m.fact_passport_blacklist)


def terminals_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """The terminals dimension loaded insert-only."""
    return FraudModel(spark, root).terminals_insert_only.drop("batch_date")


def terminals_scd1(spark: SparkSession, root: str) -> DataFrame:
    """The terminals dimension kept as a type-1 slowly changing dimension."""
    m = FraudModel(spark, root)
    return dimensions.scd1_history(m.terminal_rows, "terminal_id", TERMINAL_ATTRS, m.batch_times)


def terminals_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 versions of terminal attributes with validity dates."""
    return dimensions.scd2_history(FraudModel(spark, root).terminal_rows, "terminal_id", TERMINAL_ATTRS)


def terminal_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Terminals present in one snapshot and missing from the next."""
    return dimensions.snapshot_deletions(FraudModel(spark, root).terminal_rows, "terminal_id")


def terminal_changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, deleted and unchanged terminal ids per snapshot day."""
    return dimensions.snapshot_changes(FraudModel(spark, root).terminal_rows, "terminal_id", TERMINAL_ATTRS)


def clients_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The clients dimension after all days of full extracts."""
    return FraudModel(spark, root).bank_dimension("clients")


def extract_bank_clients(spark: SparkSession, root: str) -> DataFrame:
    """The clients extract in warehouse column order."""
    return bank.stage_clients(FraudModel(spark, root).clients)


def extract_bank_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts extract, ``account`` renamed to ``account_num``."""
    return bank.stage_accounts(FraudModel(spark, root).accounts)


def extract_bank_cards(spark: SparkSession, root: str) -> DataFrame:
    """The cards extract with the source's audit columns."""
    return bank.stage_cards(FraudModel(spark, root).cards)


def blacklist_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct passports, and passports new or dropped against the previous file, per day."""
    rows = FraudModel(spark, root).blacklist_rows
    dates = dimensions.snapshot_dates(rows)
    per_day = rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("passport_num").alias("passports"))
    pp = rows.select("batch_date", "passport_num").distinct()
    prev = (pp.join(F.broadcast(dates.select("batch_date", "next_date")), "batch_date")  # one row per day
            .where(F.col("next_date").isNotNull())
            .select(F.col("next_date").alias("batch_date"), "passport_num"))
    new = pp.join(prev, ["batch_date", "passport_num"], "left_anti").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("new_passports"))
    dropped = prev.join(pp, ["batch_date", "passport_num"], "left_anti").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("dropped_passports"))
    return (per_day.join(new, "batch_date", "left").join(dropped, "batch_date", "left")
            .select("batch_date", "rows", "passports",
                    F.coalesce("new_passports", F.lit(0)).cast("bigint").alias("new_passports"),
                    F.coalesce("dropped_passports", F.lit(0)).cast("bigint").alias("dropped_passports")))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per transactions file: rows received, quarantined, dropped as late and loaded."""
    m = FraudModel(spark, root)
    cut = F.broadcast(m.calendar.select("batch_date", "is_first", "watermark_before"))  # one row per day
    wm = F.col("watermark_before")
    valid = F.col("reason").isNull()
    loaded = valid & (F.col("is_first") | wm.isNull() | (F.col("trans_date") > wm))
    return (m.validated.join(cut, "batch_date", "left").groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("received"), F.count_if(~valid).alias("quarantined"),
                 F.count_if(valid & ~loaded).alias("late"), F.count_if(loaded).alias("loaded")))


def duplicate_snapshot_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminal ids listed more than once in one daily snapshot."""
    rows = FraudModel(spark, root).terminal_rows
    return (rows.groupBy("batch_date", "terminal_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*TERMINAL_ATTRS)).alias("distinct_rows"))
            .where(F.col("copies") > 1))


PARSE_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM parsed"

QUARANTINE_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT source_file, trans_id, transaction_date, amount, reason FROM vr WHERE reason IS NOT NULL
"""

PARSE_TERMINAL_SNAPSHOTS_SQL = WAREHOUSE_CTES + "SELECT * FROM term_rows"

PARSE_BLACKLIST_FILES_SQL = WAREHOUSE_CTES + "SELECT batch_date, passport_num, entry_dt FROM bl_rows"

BATCH_HIGH_WATERMARKS_SQL = WAREHOUSE_CTES + "SELECT * FROM hw"

WATERMARK_HISTORY_SQL = WAREHOUSE_CTES + """
SELECT batch_date, watermark_before, watermark_after FROM cal WHERE has_transactions
"""

FACT_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM facts"

LATE_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT p.batch_date, p.trans_id, p.trans_date, p.card_num, c.watermark_before AS watermark
FROM parsed p JOIN cal c USING (batch_date)
WHERE NOT (c.is_first OR c.watermark_before IS NULL OR p.trans_date > c.watermark_before)
"""

FACT_PASSPORT_BLACKLIST_SQL = WAREHOUSE_CTES + "SELECT * FROM bl_fact"

DROPPED_BLACKLIST_ENTRIES_SQL = WAREHOUSE_CTES + """
SELECT passport_num, min(batch_date) AS first_file_date, min(entry_dt) AS min_entry_dt FROM bl_rows
WHERE passport_num NOT IN (SELECT passport_num FROM bl_fact) GROUP BY passport_num
"""

TERMINALS_INSERT_ONLY_SQL = WAREHOUSE_CTES + """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, create_dt, update_dt FROM term_dim
"""

TERMINALS_SCD1_SQL = WAREHOUSE_CTES + """,
dv AS (
  SELECT batch_date, terminal_id, count(*) AS variants, min(terminal_type) AS terminal_type,
         min(terminal_city) AS terminal_city, min(terminal_address) AS terminal_address,
         min(coalesce(terminal_type, '') || chr(1) || coalesce(terminal_city, '') || chr(1) ||
             coalesce(terminal_address, '')) AS k
  FROM (SELECT DISTINCT batch_date, terminal_id, terminal_type, terminal_city, terminal_address FROM term_rows)
  GROUP BY batch_date, terminal_id
),
acc AS (
  SELECT d.*, bt.batch_time,
         lag(terminal_type) OVER w AS p_type, lag(terminal_city) OVER w AS p_city,
         lag(terminal_address) OVER w AS p_addr, row_number() OVER w AS rn,
         row_number() OVER (PARTITION BY terminal_id ORDER BY batch_date DESC) AS rn_desc
  FROM dv d LEFT JOIN bt USING (batch_date)
  WHERE variants = 1
  WINDOW w AS (PARTITION BY terminal_id ORDER BY batch_date)
)
SELECT terminal_id,
       max(terminal_type) FILTER (WHERE rn_desc = 1) AS terminal_type,
       max(terminal_city) FILTER (WHERE rn_desc = 1) AS terminal_city,
       max(terminal_address) FILTER (WHERE rn_desc = 1) AS terminal_address,
       max(batch_time) FILTER (WHERE rn = 1) AS create_dt,
       coalesce(max(batch_time) FILTER (WHERE rn > 1 AND (terminal_type IS DISTINCT FROM p_type
                OR terminal_city IS DISTINCT FROM p_city OR terminal_address IS DISTINCT FROM p_addr)),
                TIMESTAMP '9999-12-31 00:00:00') AS update_dt
FROM acc GROUP BY terminal_id
"""

TERMINAL_DELETIONS_SQL = WAREHOUSE_CTES + """,
fd AS (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
       FROM (SELECT DISTINCT batch_date FROM term_rows)),
ids AS (SELECT DISTINCT batch_date, terminal_id FROM term_rows)
SELECT fd.next_date AS batch_date, i.terminal_id FROM ids i JOIN fd USING (batch_date)
WHERE fd.next_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids j WHERE j.batch_date = fd.next_date AND j.terminal_id = i.terminal_id)
"""

CLIENTS_DIMENSION_SQL = WAREHOUSE_CTES + """
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       (SELECT min(batch_date) FROM cal)::TIMESTAMP AS create_dt, TIMESTAMP '9999-12-31 00:00:00' AS update_dt
FROM bank_clients
"""

EXTRACT_BANK_CLIENTS_SQL = """
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
FROM bank_clients
"""

EXTRACT_BANK_ACCOUNTS_SQL = "SELECT account_num, valid_to, client FROM bank_accounts"

EXTRACT_BANK_CARDS_SQL = "SELECT card_num, account_num, create_dt, update_dt FROM bank_cards"

DISCOVER_DAILY_BATCHES_SQL = r"""
WITH f AS (
  SELECT DISTINCT 't' AS kind, source_file FROM card_transactions
  UNION ALL SELECT DISTINCT 'm', source_file FROM terminal_snapshots
  UNION ALL SELECT DISTINCT 'b', source_file FROM passport_blacklist
),
d AS (SELECT kind, source_file,
             try_strptime(regexp_extract(source_file, '([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y')::DATE AS batch_date
      FROM f)
SELECT batch_date, max(source_file) FILTER (WHERE kind = 't') AS transactions_file,
       max(source_file) FILTER (WHERE kind = 'm') AS terminals_file,
       max(source_file) FILTER (WHERE kind = 'b') AS blacklist_file,
       count(DISTINCT kind) = 3 AS complete
FROM d GROUP BY batch_date
"""

BLACKLIST_GROWTH_BY_DAY_SQL = WAREHOUSE_CTES + """,
fd AS (SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev_date
       FROM (SELECT DISTINCT batch_date FROM bl_rows)),
pp AS (SELECT DISTINCT batch_date, passport_num FROM bl_rows)
SELECT fd.batch_date,
       (SELECT count(*) FROM bl_rows r WHERE r.batch_date = fd.batch_date) AS rows,
       (SELECT count(*) FROM pp WHERE pp.batch_date = fd.batch_date) AS passports,
       (SELECT count(*) FROM pp a WHERE a.batch_date = fd.batch_date AND NOT EXISTS
          (SELECT 1 FROM pp b WHERE b.batch_date = fd.prev_date AND b.passport_num = a.passport_num)) AS new_passports,
       (SELECT count(*) FROM pp a WHERE a.batch_date = fd.prev_date AND NOT EXISTS
          (SELECT 1 FROM pp b WHERE b.batch_date = fd.batch_date AND b.passport_num = a.passport_num))
         AS dropped_passports
FROM fd
"""

LOAD_RECONCILIATION_SQL = WAREHOUSE_CTES + """
SELECT v.batch_date, count(*) AS received, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE reason IS NULL AND NOT (c.is_first OR c.watermark_before IS NULL
                                                     OR v.trans_date > c.watermark_before)) AS late,
       count(*) FILTER (WHERE reason IS NULL AND (c.is_first OR c.watermark_before IS NULL
                                                 OR v.trans_date > c.watermark_before)) AS loaded
FROM vr v LEFT JOIN cal c USING (batch_date) GROUP BY v.batch_date
"""

DUPLICATE_SNAPSHOT_TERMINALS_SQL = WAREHOUSE_CTES + """
SELECT batch_date, terminal_id, count(*) AS copies,
       count(DISTINCT (terminal_type, terminal_city, terminal_address)) AS distinct_rows
FROM term_rows GROUP BY batch_date, terminal_id HAVING count(*) > 1
"""
