"""A hand-built set of raw tables exercising each fraud rule.

All names, passports, phones and card numbers are made up for the test.
Client i has passport '0000 00000i'; account Aj has card '0000 0000 0000 000j'
(stored with a trailing space). Terminal T1 is in North, T2 in South, T9 is unknown.
"""

import datetime as dt

D = dt.date
T = dt.datetime

CLIENTS = [
    # client_id, last, first, patronymic, birth, passport, valid_to, phone, create_dt, update_dt
    ("1", "L1", "F1", "P1", D(1980, 1, 1), "0000 000001", None, "+0 900 000-00-01", T(2020, 1, 1), None),
    ("2", "L2", "F2", "P2", D(1980, 1, 1), "0000 000002", D(2021, 3, 2), "+0 900 000-00-02", T(2020, 1, 1), None),
    ("3", "L3", "F3", "P3", D(1980, 1, 1), "0000 000003", None, "+0 900 000-00-03", T(2020, 1, 1), None),
    ("4", "L4", "F4", None, D(1980, 1, 1), "0000 000004", None, "+0 900 000-00-04", T(2020, 1, 1), None),
    ("5", "L5", "F5", "P5", D(1980, 1, 1), "0000 000005", None, "+0 900 000-00-05", T(2020, 1, 1), None),
    ("6", "L6", "F6", "P6", D(1980, 1, 1), "0000 000006", None, "+0 900 000-00-06", T(2020, 1, 1), None),
    ("7", "L7", "F7", "P7", D(1980, 1, 1), "0000 000007", D(2020, 1, 1), "+0 900 000-00-07", T(2020, 1, 1), None),
]
ACCOUNTS = [
    ("A1", None, "1"), ("A2", None, "2"), ("A3", D(2021, 3, 1), "3"), ("A4", None, "3"), ("A5", None, "4"),
    ("A6", D(2021, 3, 1), "5"), ("A7", None, "6"),
]
CARDS = [(f"0000 0000 0000 000{j} ", f"A{j}") for j in range(1, 8)]
TERMINALS = [("T1", "POS", "North", "1 Main St"), ("T2", "ATM", "South", "2 Side St")]
BLACKLIST = [(D(2021, 3, 1), "0000 000003"), (D(2021, 3, 3), "0000 000004")]
OPERATIONS = [
    # time, card j, type, amount, result, terminal
    ("2021-03-01 09:00:00", 1, "PAYMENT", "100", "SUCCESS", "T1"),
    ("2021-03-02 00:00:00", 2, "PAYMENT", "10", "SUCCESS", "T1"),
    ("2021-03-02 00:00:01", 2, "WITHDRAW", "2000", "REJECT", "T1"),
    ("2021-03-02 10:00:00", 3, "PAYMENT", "10", "SUCCESS", "T1"),
    ("2021-03-02 11:00:00", 4, "PAYMENT", "10", "SUCCESS", "T9"),
    ("2021-03-01 12:00:00", 5, "PAYMENT", "10", "SUCCESS", "T1"),
    ("2021-03-03 12:00:00", 6, "DEPOSIT", "10", "SUCCESS", "T1"),
    ("2021-03-03 13:00:00", 7, "PAYMENT", "900", "REJECT", "T1"),
    ("2021-03-03 13:05:00", 7, "PAYMENT", "800", "REJECT", "T1"),
    ("2021-03-03 13:10:00", 7, "PAYMENT", "700", "REJECT", "T2"),
    ("2021-03-03 14:00:00", 9, "PAYMENT", "10", "SUCCESS", "T1"),
]

EXPECTED_DEFAULT = {
    ("0000 000002", "1"): (T(2021, 3, 2, 0, 0, 1), "L2 F2 P2"),
    ("0000 000003", "1"): (T(2021, 3, 2, 11, 0, 0), "L3 F3 P3"),
    ("0000 000003", "2"): (T(2021, 3, 2, 10, 0, 0), "L3 F3 P3"),
    ("0000 000004", "1"): (T(2021, 3, 1, 12, 0, 0), "L4 F4 "),
}
EXPECTED_SEQUENCE = {
    ("0000 000006", "3"): (T(2021, 3, 3, 13, 10, 0), "L6 F6 P6"),
    ("0000 000006", "4"): (T(2021, 3, 3, 13, 5, 0), "L6 F6 P6"),
}


def write_fixture(spark, root: str) -> None:
    tx = [(str(900 + i), "transactions_01032021.txt", t, a, f"0000 0000 0000 000{j}", ty, r, term)
          for i, (t, j, ty, a, r, term) in enumerate(OPERATIONS)]
    spark.createDataFrame(tx, "trans_id string, source_file string, transaction_date string, amount string, "
                              "card string, oper_type string, oper_result string, terminal string") \
        .write.parquet(f"{root}/card_transactions.parquet")
    spark.createDataFrame([("terminals_01032021.xlsx", *t) for t in TERMINALS],
                          "source_file string, terminal_id string, terminal_type string, terminal_city string, "
                          "terminal_address string").write.parquet(f"{root}/terminal_snapshots.parquet")
    spark.createDataFrame([("passport_blacklist_01032021.xlsx", *b) for b in BLACKLIST],
                          "source_file string, entry_dt date, passport_num string") \
        .write.parquet(f"{root}/passport_blacklist.parquet")
    spark.createDataFrame(CLIENTS, "client_id string, last_name string, first_name string, patronymic string, "
                                   "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                                   "create_dt timestamp_ntz, update_dt timestamp_ntz") \
        .write.parquet(f"{root}/bank_clients.parquet")
    spark.createDataFrame([(a, v, c, T(2020, 1, 1), None) for a, v, c in ACCOUNTS],
                          "account_num string, valid_to date, client string, create_dt timestamp_ntz, "
                          "update_dt timestamp_ntz").write.parquet(f"{root}/bank_accounts.parquet")
    spark.createDataFrame([(c, a, T(2020, 1, 1), None) for c, a in CARDS],
                          "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz") \
        .write.parquet(f"{root}/bank_cards.parquet")
