"""Whole daily files: workbooks written anew, and a warehouse load from text files and workbooks."""

import csv
import datetime as dt

import pytest
from cardwatch.sources.transactions import unpack_transactions

BANK = ("bank_clients", "bank_accounts", "bank_cards")
FEEDS = {"card_transactions": "transactions_{}.txt", "terminal_snapshots": "terminals_{}.xlsx",
         "passport_blacklist": "passport_blacklist_{}.xlsx"}
#: The second day lacks its terminals, the third its transactions.
MISSING = {"terminals_02042026.xlsx", "transactions_03042026.txt"}
DAY_ZERO = dt.date(1899, 12, 30)


def test_carriage_returns_are_no_text(spark):
    # made-up lines; the last one ends in a carriage return alone
    content = b"\xef\xbb\xbfheader\r\n1;2026-04-01 10:00:00;5;c;PAYMENT;SUCCESS;T1\r\n\r\n2;;;;;;T2\r"
    files = spark.createDataFrame([("a/transactions_01042026.txt", bytearray(content))], "path string, content binary")
    rows = unpack_transactions(files).select("trans_id", "terminal", "amount").collect()
    assert sorted(map(tuple, rows)) == [("1", "T1", "5"), ("2", "T2", None)]
