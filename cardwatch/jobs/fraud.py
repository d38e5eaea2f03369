"""Jobs of the transaction mart, the four fraud rules and the fraud report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.warehouse_sql import WAREHOUSE_CTES
from cardwatch.operators import report, rules
from cardwatch.operators.sequence import number_rows
from cardwatch.plans.model import FraudModel
from cardwatch.session import new_run_dir
from cardwatch.sinks.tables import export_json


def transaction_mart(spark: SparkSession, root: str) -> DataFrame:
    """Spending operations of known cards joined with client, account, card and terminal city."""
    return FraudModel(spark, root).transaction_mart


def expired_account_operations(spark: SparkSession, root: str) -> DataFrame:
    """Rule 2: spending after the card's account contract ended."""
    return rules.expired_account_operations(FraudModel(spark, root).flagged())


def bad_passport_operations(spark: SparkSession, root: str) -> DataFrame:
    """Rule 1: spending with an expired or blacklisted passport, unless rule 2 applies."""
    return rules.bad_passport_operations(FraudModel(spark, root).flagged())


def collapse_operations(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows sharing card, passport, time, amount and city collapsed into one operation."""
    return FraudModel(spark, root).collapsed


def card_operation_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each collapsed operation next to the previous one on the same card and passport."""
    return (FraudModel(spark, root).sequence
            .select("card_num", "passport_num", "trans_date", "amt", "terminal_city", "oper_result",
                    "previous_amt", "amount_drop", "previous_city", "city_changed"))


def city_change_operations(spark: SparkSession, root: str) -> DataFrame:
    """Rule 3: an operation in a different city from the card's previous operation."""
    return (rules.city_change_operations(FraudModel(spark, root).sequence)
            .select("card_num", "passport_num", "trans_date", "amt", "terminal_city", "previous_city"))


def amount_probing_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Whole attacks on a card: rejected operations of falling amounts, and how much the last one took."""
    m = FraudModel(spark, root)
    return rules.amount_probing_attacks(m.collapsed, m.segments)


def amount_probing_operations(spark: SparkSession, root: str) -> DataFrame:
    """Rule 4: a rejected operation for less than the previous amount, unless rule 3 fires."""
    return (rules.amount_probing_operations(FraudModel(spark, root).sequence)
            .select("card_num", "passport_num", "trans_date", "amt", "previous_amt"))


def fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """The fraud report over all history for rules 1 and 2."""
    return FraudModel(spark, root).fraud_report


def fraud_report_all_rules(spark: SparkSession, root: str) -> DataFrame:
    """The fraud report with all four rules."""
    return FraudModel(spark, root).fraud_report_all_rules


def fraud_findings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Findings per operation day and rule, before they are collapsed into the report."""
    m = FraudModel(spark, root)
    doc = report.document_findings(m.flagged()).select("trans_date", "passport_num", "event_type")
    seq = report.sequence_findings(m.sequence).select("trans_date", "passport_num", "event_type")
    return (doc.unionByName(seq).groupBy(F.to_date("trans_date").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("findings"), F.count_distinct("passport_num").alias("passports")))


def fraud_exposure_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Amount spent in operations flagged by rules 1 and 2, per terminal city."""
    doc = report.document_findings(FraudModel(spark, root).flagged())
    return (doc.groupBy("terminal_city")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.coalesce(F.sum("amt"), F.lit(0).cast("decimal(28,2)")).alias("flagged_amt"),
                 F.count_distinct("passport_num").alias("passports")))


def client_operation_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each client's spending operations numbered in time order."""
    mart = FraudModel(spark, root).transaction_mart.select(
        "client_id", "fio", "trans_id", "trans_date", "amt", "terminal_city")
    # Rows tied on time and id are further ordered by amount and city, so numbering is repeatable.
    numbered = number_rows(mart, ("client_id",), ("trans_date", "trans_id", "amt", "terminal_city"), "seq")
    return numbered.select("client_id", "fio", "seq", "trans_id", "trans_date", "amt", "terminal_city")


def daily_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """The report as it stood after each daily load."""
    return FraudModel(spark, root).daily_report_archive


def new_findings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that first appear after each daily load."""
    m = FraudModel(spark, root)
    return report.new_findings_per_day(m.daily_report_archive, m.calendar)


def blacklisted_clients(spark: SparkSession, root: str) -> DataFrame:
    """Bank clients whose passport is listed, with when it was first listed."""
    m = FraudModel(spark, root)
    return m.clients.select("client_id", "passport_num").join(m.listed, "passport_num").select(
        "client_id", "passport_num", "listed_on", "entry_dt")


def suspicious_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients with suspicious operations, exported as a file."""
    clients = report.suspicious_clients(*FraudModel(spark, root).checked_operations(holders=False))
    return export_json(clients, f"{new_run_dir(spark, 'suspicious-clients')}/clients")


TRANSACTION_MART_SQL = WAREHOUSE_CTES + """
SELECT client_id, fio, passport_num, passport_valid_to, phone, acc_valid_to, card_num, trans_id, trans_date, amt,
       oper_result, terminal, terminal_city FROM mart
"""

EXPIRED_ACCOUNT_OPERATIONS_SQL = WAREHOUSE_CTES + """
SELECT trans_id, trans_date, passport_num, card_num, acc_valid_to FROM flagged WHERE account_expired
"""

BAD_PASSPORT_OPERATIONS_SQL = WAREHOUSE_CTES + """
SELECT trans_id, trans_date, passport_num, card_num, expired, blacklisted FROM flagged
WHERE NOT account_expired AND (expired OR blacklisted)
"""

COLLAPSE_OPERATIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM collapsed"

CARD_OPERATION_SEQUENCE_SQL = WAREHOUSE_CTES + """
SELECT card_num, passport_num, trans_date, amt, terminal_city, oper_result, previous_amt, amount_drop,
       previous_city, city_changed FROM seq
"""

CITY_CHANGE_OPERATIONS_SQL = WAREHOUSE_CTES + """
SELECT card_num, passport_num, trans_date, amt, terminal_city, previous_city FROM seq WHERE city_changed
"""

AMOUNT_PROBING_ATTACKS_SQL = WAREHOUSE_CTES + """,
linked AS (
  SELECT *, coalesce(contains(lag(oper_result) OVER w, 'REJECT') AND amt < lag(amt) OVER w, false) AS continues,
         row_number() OVER w AS place
  FROM collapsed
  WINDOW w AS (PARTITION BY card_num, passport_num ORDER BY trans_date NULLS LAST, amt NULLS LAST, terminal_city NULLS LAST)
),
chained AS (
  SELECT *, count(*) FILTER (WHERE NOT continues) OVER (PARTITION BY card_num, passport_num ORDER BY place) AS chain
  FROM linked
)
SELECT card_num, passport_num, arg_min(trans_date, place) AS started, arg_max(trans_date, place) AS ended,
       count(*) AS attempts, first(amt ORDER BY place) AS first_amt, last(amt ORDER BY place) AS last_amt,
       CASE WHEN last(oper_result ORDER BY place) = 'SUCCESS' THEN last(amt ORDER BY place) END AS taken_amt
FROM chained GROUP BY card_num, passport_num, chain HAVING count(*) > 1
"""

AMOUNT_PROBING_OPERATIONS_SQL = WAREHOUSE_CTES + """
SELECT card_num, passport_num, trans_date, amt, previous_amt FROM seq
WHERE NOT coalesce(city_changed, false) AND amount_drop > 0 AND oper_result LIKE '%REJECT%'
"""

_DOC_FINDINGS = """,
doc AS (
  SELECT *, CASE WHEN account_expired THEN '2' WHEN expired OR blacklisted THEN '1' END AS event_type FROM flagged
),
docf AS (SELECT * FROM doc WHERE event_type IS NOT NULL),
seqf AS (
  SELECT *, CASE WHEN coalesce(city_changed, false) THEN '3'
                 WHEN coalesce(amount_drop > 0 AND oper_result LIKE '%REJECT%', false) THEN '4' END AS event_type
  FROM seq
)
"""

FRAUD_REPORT_SQL = WAREHOUSE_CTES + _DOC_FINDINGS + """
SELECT max(trans_date) AS event_dt, passport_num AS passport, max(fio) AS fio, max(phone) AS phone, event_type,
       max(trans_date) AS report_dt
FROM docf GROUP BY passport_num, event_type
"""

FRAUD_REPORT_ALL_RULES_SQL = WAREHOUSE_CTES + _DOC_FINDINGS + """
SELECT max(trans_date) AS event_dt, passport_num AS passport, max(fio) AS fio, max(phone) AS phone, event_type,
       max(trans_date) AS report_dt
FROM docf GROUP BY passport_num, event_type
UNION ALL
SELECT max(trans_date), passport_num, max(fio), max(phone), event_type, max(trans_date)
FROM seqf WHERE event_type IS NOT NULL GROUP BY passport_num, event_type
"""

FRAUD_FINDINGS_BY_DAY_SQL = WAREHOUSE_CTES + _DOC_FINDINGS + """
SELECT CAST(trans_date AS DATE) AS day, event_type, count(*) AS findings, count(DISTINCT passport_num) AS passports
FROM (SELECT trans_date, passport_num, event_type FROM docf
      UNION ALL SELECT trans_date, passport_num, event_type FROM seqf WHERE event_type IS NOT NULL)
GROUP BY 1, 2
"""

FRAUD_EXPOSURE_BY_CITY_SQL = WAREHOUSE_CTES + _DOC_FINDINGS + """
SELECT terminal_city, count(*) AS operations, coalesce(sum(amt), 0)::DECIMAL(28,2) AS flagged_amt,
       count(DISTINCT passport_num) AS passports
FROM docf GROUP BY terminal_city
"""

CLIENT_OPERATION_TIMELINE_SQL = WAREHOUSE_CTES + """
SELECT client_id, fio,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY trans_date ASC NULLS LAST, trans_id ASC NULLS LAST,
                               amt ASC NULLS LAST, terminal_city ASC NULLS LAST) AS INTEGER) AS seq,
       trans_id, trans_date, amt, terminal_city
FROM mart
"""

DAILY_REPORT_ARCHIVE_SQL = WAREHOUSE_CTES + _DOC_FINDINGS + """,
arch AS (
  SELECT c.batch_date, max(d.trans_date) AS event_dt, d.passport_num AS passport, max(d.fio) AS fio,
         max(d.phone) AS phone, d.event_type, max(d.trans_date) AS report_dt
  FROM cal c
  JOIN (SELECT doc.*, l.listed_on FROM doc LEFT JOIN listed l USING (passport_num)) d
    ON d.batch_date <= c.batch_date
  WHERE d.account_expired OR d.expired OR (d.blacklisted AND d.listed_on <= c.batch_date)
  GROUP BY c.batch_date, d.passport_num, d.event_type
)
SELECT * FROM arch
"""

NEW_FINDINGS_PER_DAY_SQL = DAILY_REPORT_ARCHIVE_SQL.replace("SELECT * FROM arch", """
SELECT a.batch_date, a.passport, a.event_type, a.event_dt, a.fio, a.phone
FROM arch a JOIN cal c USING (batch_date)
WHERE NOT EXISTS (SELECT 1 FROM arch p WHERE p.batch_date = c.previous_batch_date AND p.passport = a.passport
                  AND p.event_type = a.event_type)
""")

BLACKLISTED_CLIENTS_SQL = WAREHOUSE_CTES + """
SELECT c.client_id, c.passport_num, l.listed_on, l.entry_dt FROM bank_clients c JOIN listed l USING (passport_num)
"""

SUSPICIOUS_CLIENTS_SQL = WAREHOUSE_CTES + """
, broken AS (
  SELECT f.*, CASE WHEN f.account_expired THEN '2' WHEN f.expired OR f.blacklisted THEN '1' END AS document_type,
         CASE WHEN s.city_changed THEN '3' WHEN s.amount_drop > 0 AND s.oper_result LIKE '%REJECT%' THEN '4' END
           AS sequence_type
  FROM flagged f JOIN seq s ON s.card_num = f.card_num AND s.passport_num IS NOT DISTINCT FROM f.passport_num
    AND s.trans_date = f.trans_date AND s.amt IS NOT DISTINCT FROM f.amt
    AND s.terminal_city IS NOT DISTINCT FROM f.terminal_city
)
SELECT client_id, any_value(fio) AS fio, any_value(passport_num) AS passport_num, any_value(phone) AS phone,
       list_sort(list_distinct(list(document_type) || list(sequence_type))) AS event_types,
       list_sort(list(DISTINCT card_num)) AS cards, count(*) AS operations,
       coalesce(sum(amt), 0)::DECIMAL(28,2) AS flagged_amt, min(trans_date) AS first_event, max(trans_date) AS last_event
FROM broken WHERE document_type IS NOT NULL OR sequence_type IS NOT NULL GROUP BY client_id
"""
