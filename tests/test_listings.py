"""Passports that the daily loads missed: their holders are found, also by the loads that follow."""

import datetime as dt

from cardwatch.plans.daily_load import TableFeeds, run_daily_load
from cardwatch.plans.listings import recover_listings
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from tests.helpers import rows_of

#: Made-up blacklist: 1 is listed in time, 2 back-dated, 3 undated and 4 with other spaces than the client's passport.
LISTED = [(1, dt.date(2026, 4, 1), "0000 000001"), (2, dt.date(2026, 3, 1), "0000 000002"), (2, None, "0000 000003"),
          (1, dt.date(2026, 4, 1), " 0000000004 "), (2, None, "0000 00000x")]


def write_tables(spark, root):
    operations = [(f"{day}-{n}", f"transactions_0{day}042026.txt", f"2026-04-0{day} 1{n}:00:00", "5", f"000{n}", "PAYMENT", "SUCCESS", None)
                  for day in (1, 2, 3) for n in range(1, 6) if (day, n) != (3, 3)]
    tables = {
        "card_transactions": (operations, "trans_id string, source_file string, transaction_date string, amount string, "
                                          "card string, oper_type string, oper_result string, terminal string"),
        "terminal_snapshots": ([], "source_file string, terminal_id string, terminal_type string, terminal_city string, "
                                   "terminal_address string"),
        "passport_blacklist": ([(f"passport_blacklist_0{day}042026.xlsx", *entry) for day, *entry in LISTED],
                               "source_file string, entry_dt date, passport_num string"),
        # The account of client 4 ended after the first day; client 2's passport after the second.
        "bank_clients": ([(str(n), "L", "F", None, None, f"0000 00000{n}", dt.date(2026, 4, 3) if n == 2 else None, None)
                          for n in range(1, 6)],
                         "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
                         "passport_num string, passport_valid_to date, phone string"),
        "bank_accounts": ([(f"A{n}", dt.date(2026, 4, 2) if n == 4 else None, str(n)) for n in range(1, 6)],
                          "account_num string, valid_to date, client string"),
        "bank_cards": ([(f"000{n}", f"A{n}", None, None) for n in range(1, 6)],
                       "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_missed_passports_are_listed_once_and_for_good(spark, tmp_path):
    root = str(tmp_path / "raw")
    write_tables(spark, root)
    wh, feeds = Warehouse(spark, str(tmp_path / "warehouse")), TableFeeds(spark, root)
    wh.init()
    batches = feeds.batches()
    for number, batch in enumerate(batches[:2]):
        run_daily_load(spark, wh, feeds, batch, first=number == 0)

    def found(rows):
        return {(r.passport[-1], r.event_type): (r.event_dt.day, r.asDict().get("change")) for r in rows.collect()}

    assert found(wh.read("rep_fraud")) == {("1", "1"): (2, None), ("4", "2"): (2, None)}
    model = FraudModel(spark, root, until="2026-04-02")
    assert found(recover_listings(model, wh)) == {
        ("1", "1"): (2, "same"), ("2", "1"): (2, "new"), ("3", "1"): (2, "new"), ("4", "1"): (1, "new"), ("4", "2"): (2, "same")}
    blacklist = rows_of(wh.read("fact_passport_blacklist"))
    assert {row[0] for row in blacklist} == {"0000 000001", " 0000000004 ", "0000 000004", "0000 000002", "0000 000003", "0000 00000x"}

    assert {change for _, change in found(recover_listings(model, wh)).values()} == {"same"}
    assert rows_of(wh.read("fact_passport_blacklist")) == blacklist

    # The next day builds on the corrected report and knows the passports.
    run_daily_load(spark, wh, feeds, batches[2], first=False)
    assert found(wh.read("rep_fraud")) == {("1", "1"): (3, None), ("2", "1"): (3, None), ("3", "1"): (2, None), ("4", "1"): (1, None),
                                           ("4", "2"): (3, None)}
