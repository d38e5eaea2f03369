"""Fixed schemas of the raw feeds, staging, warehouse and report tables.

Identifiers are text (leading zeros matter), amounts are ``decimal(18,2)``
and times are ``timestamp_ntz``: the bank's files carry wall-clock times with
no zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
AMT = T.DecimalType(18, 2)

#: Names of the raw input tables, each a set of rows tagged with source_file.
RAW_TABLES = ("card_transactions", "terminal_snapshots", "passport_blacklist",
              "bank_clients", "bank_accounts", "bank_cards")


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Raw transactions file, in file column order, every field read as text.
RAW_TRANSACTIONS = struct(("trans_id", S), ("transaction_date", S), ("amount", S), ("card", S),
                          ("oper_type", S), ("oper_result", S), ("terminal", S))

#: Raw terminals workbook sheet, bound by position.
RAW_TERMINALS = struct(("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
                       ("terminal_address", S))

#: Raw blacklist workbook sheet: the date column comes first.
RAW_BLACKLIST = struct(("entry_dt", D), ("passport_num", S))

STG_TRANSACTIONS = struct(("trans_id", S), ("trans_date", TS), ("card_num", S), ("oper_type", S),
                          ("amt", AMT), ("oper_result", S), ("terminal", S))
STG_TERMINALS = RAW_TERMINALS
STG_BLACKLIST = struct(("passport_num", S), ("entry_dt", D))
STG_CARDS = struct(("card_num", S), ("account_num", S), ("create_dt", TS), ("update_dt", TS))
STG_ACCOUNTS = struct(("account_num", S), ("valid_to", D), ("client", S))
STG_CLIENTS = struct(("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
                     ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S))

AUDIT = (("create_dt", TS), ("update_dt", TS))

FACT_TRANSACTIONS = struct(("batch_date", D), *[(f.name, f.dataType) for f in STG_TRANSACTIONS.fields])
FACT_BLACKLIST = struct(("passport_num", S), ("entry_dt", D), ("batch_date", D))
DIM_TERMINALS = struct(*[(f.name, f.dataType) for f in STG_TERMINALS.fields], *AUDIT)
DIM_CARDS = STG_CARDS
DIM_ACCOUNTS = struct(*[(f.name, f.dataType) for f in STG_ACCOUNTS.fields], *AUDIT)
DIM_CLIENTS = struct(*[(f.name, f.dataType) for f in STG_CLIENTS.fields], *AUDIT)
WATERMARK = struct(("batch_date", D), ("watermark_before", TS), ("watermark_after", TS))
REPORT = struct(("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
                ("report_dt", TS))
QUARANTINE = struct(("source_file", S), ("trans_id", S), ("transaction_date", S), ("amount", S),
                    ("reason", S))
LEDGER = struct(("file_name", S), ("kind", S), ("batch_date", D))


@dataclass(frozen=True)
class Dimension:
    """How one dimension is keyed and stamped when loaded."""

    name: str
    key: str
    columns: tuple[str, ...]
    stamps_audit: bool = True  # cards keep the audit columns of the source


DIMENSIONS = {
    "terminals": Dimension("terminals", "terminal_id", tuple(STG_TERMINALS.fieldNames())),
    "clients": Dimension("clients", "client_id", tuple(STG_CLIENTS.fieldNames())),
    "accounts": Dimension("accounts", "account_num", tuple(STG_ACCOUNTS.fieldNames())),
    "cards": Dimension("cards", "card_num", tuple(STG_CARDS.fieldNames()), stamps_audit=False),
}

#: Warehouse column widths in characters, per raw table and column. Values
#: longer than these overflow the ``varchar(n)`` columns of the warehouse.
FIELD_WIDTHS = {
    "card_transactions": {"trans_id": 20, "card": 20, "oper_type": 12, "oper_result": 10, "terminal": 12},
    "terminal_snapshots": {"terminal_id": 10, "terminal_type": 10, "terminal_city": 30,
                           "terminal_address": 120},
    "passport_blacklist": {"passport_num": 30},
    "bank_clients": {"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20,
                     "passport_num": 18, "phone": 16},
    "bank_accounts": {"account_num": 20, "client": 10},
    "bank_cards": {"card_num": 20, "account_num": 20},
}

#: The warehouse tables created by ``init_warehouse`` and their schemas.
WAREHOUSE_TABLES = {
    "stg_transactions": STG_TRANSACTIONS,
    "stg_terminals": STG_TERMINALS,
    "stg_blacklist": STG_BLACKLIST,
    "stg_cards": STG_CARDS,
    "stg_accounts": STG_ACCOUNTS,
    "stg_clients": STG_CLIENTS,
    "stg_quarantine": QUARANTINE,
    "meta_watermark": WATERMARK,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_passport_blacklist": FACT_BLACKLIST,
    "dim_terminals": DIM_TERMINALS,
    "dim_cards": DIM_CARDS,
    "dim_accounts": DIM_ACCOUNTS,
    "dim_clients": DIM_CLIENTS,
    "rep_fraud": REPORT,
    "meta_ledger": LEDGER,
}
