"""Jobs of data-quality checks on the feeds and the bank extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.jobs.warehouse_sql import WAREHOUSE_CTES
from cardwatch.operators import quality
from cardwatch.plans.model import FraudModel
from cardwatch.schemas import FIELD_WIDTHS


def check_field_widths(spark: SparkSession, root: str) -> DataFrame:
    """Input values longer than the warehouse column widths, per table and column."""
    m = FraudModel(spark, root)
    return quality.check_field_widths({t: m.raw(t) for t in FIELD_WIDTHS}, FIELD_WIDTHS)


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose client is missing from the clients extract."""
    m = FraudModel(spark, root)
    return quality.orphan_accounts(m.accounts, m.clients)


def orphan_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose account is missing from the accounts extract."""
    m = FraudModel(spark, root)
    return quality.orphan_cards(m.cards, m.accounts)


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Operation ids delivered more than once, and whether the copies agree."""
    return quality.duplicate_transactions(FraudModel(spark, root).raw("card_transactions"))


def shared_passports(spark: SparkSession, root: str) -> DataFrame:
    """Passports held by more than one client."""
    return quality.shared_passports(FraudModel(spark, root).clients)


def unmatched_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers in the facts that match no bank card."""
    m = FraudModel(spark, root)
    return quality.unmatched_card_transactions(m.fact_transactions, m.cards)


def unknown_terminal_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Terminal ids in the facts that no snapshot lists."""
    m = FraudModel(spark, root)
    return quality.unknown_terminal_transactions(m.fact_transactions, m.raw("terminal_snapshots"))


def _width_sql() -> str:
    parts = []
    for table, cols in FIELD_WIDTHS.items():
        for col, width in cols.items():
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, {width}::INTEGER AS width, "
                         f"count(*) FILTER (WHERE length({col}) > {width}) AS rows_over, "
                         f"max(length({col})) FILTER (WHERE length({col}) > {width})::INTEGER AS max_length "
                         f"FROM {table}")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE rows_over > 0"


CHECK_FIELD_WIDTHS_SQL = _width_sql()

ORPHAN_ACCOUNTS_SQL = """
SELECT account_num, client FROM bank_accounts a
WHERE client IS NULL OR NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client)
"""

ORPHAN_CARDS_SQL = """
SELECT card_num, account_num FROM bank_cards c
WHERE account_num IS NULL OR NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_num = c.account_num)
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT trans_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (transaction_date, amount, card, oper_type, oper_result, terminal)) > 1 AS conflicting
FROM card_transactions GROUP BY trans_id HAVING count(*) > 1
"""

SHARED_PASSPORTS_SQL = """
SELECT passport_num, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM bank_clients GROUP BY passport_num HAVING count(*) > 1
"""

UNMATCHED_CARD_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT trim(card_num) AS card, count(*) AS operations, min(trans_date) AS first_seen, max(trans_date) AS last_seen
FROM facts f
WHERE card_num IS NULL OR NOT EXISTS (SELECT 1 FROM bank_cards c WHERE substring(c.card_num, 1, 19) = trim(f.card_num))
GROUP BY 1
"""

UNKNOWN_TERMINAL_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT terminal, count(*) AS operations, count(DISTINCT card_num) AS cards FROM facts f
WHERE terminal IS NULL OR NOT EXISTS (SELECT 1 FROM terminal_snapshots t WHERE t.terminal_id = f.terminal)
GROUP BY 1
"""
