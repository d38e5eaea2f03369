"""The report that is kept up to date day by day, against full rebuilds."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.facts import FACT_COLUMNS
from cardwatch.plans import daily_load
from cardwatch.plans.daily_load import TableFeeds, run_all_days, run_daily_load
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from tests.helpers import rows_of

DAYS = 5
ALL_RULES = (1, 2, 3, 4)
LATE_CLIENT = "2"


def write_days(spark, root, days=DAYS):
    """Made-up feeds of a few days: busy cards, late operations, terminals and passports that are listed later."""
    rng = random.Random(6)
    clients = [(str(n), f"L{n}", "F", None, None, f"0000 00000{n % 7}", dt.date(2026, 4, 3) if n == 1 else None, f"+{n}", None, None)
               for n in range(8)]
    accounts = [(f"A{n}", dt.date(2026, 4, 2) if n in (2, 5) else None, str(n % 8), None, None) for n in range(10)]
    cards = [(f"0000 0000 0000 000{n} ", f"A{n}", None, None) for n in range(10)]
    operations, terminals, listed = [], [], []
    for day in range(1, days + 1):
        name = f"_0{day}042026"
        for n in range(30):
            late = rng.random() < 0.1
            time = dt.datetime(2026, 4, day) - dt.timedelta(hours=late * 2) + dt.timedelta(seconds=rng.randint(0, 86_000))
            operations.append((f"{day}-{n}", f"transactions{name}.txt", str(time), str(rng.choice([5, 50, 500])),
                               f"0000 0000 0000 000{rng.choice([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9])}",
                               rng.choice(["PAYMENT", "WITHDRAW", "DEPOSIT"]), rng.choice(["SUCCESS", "REJECT"]),
                               rng.choice(["T1", "T2", "T3", "T4", "T9", None])))
        # T3 and T4 are used from the first day on.
        terminals += [(f"terminals{name}.xlsx", f"T{n}", "POS", f"City {n % 3}", None) for n in range(1, 3 + (day > 1) + (day > 3))]
        listed += [(f"passport_blacklist{name}.xlsx", dt.date(2026, 4, n), f"0000 00000{n}") for n in range(2, day + 1)]
    text = "string, {} string, {} string, {} string"
    tables = {
        "card_transactions": (operations, "trans_id string, source_file string, transaction_date string, amount string, "
                                          "card string, oper_type string, oper_result string, terminal string"),
        "terminal_snapshots": (terminals, "source_file string, terminal_id " + text.format(
            "terminal_type", "terminal_city", "terminal_address")),
        "passport_blacklist": (listed, "source_file string, entry_dt date, passport_num string"),
        "bank_clients": (clients, "client_id " + text.format("last_name", "first_name", "patronymic") + ", date_of_birth date, "
                         "passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
        "bank_accounts": (accounts, "account_num string, valid_to date, client string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
        "bank_cards": (cards, "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


class GrowingFeeds(TableFeeds):
    """Feeds of a bank that takes on a client on the third day."""

    today = 1

    def clients(self):
        return super().clients().where((F.col("client_id") != LATE_CLIENT) | F.lit(self.today >= 3))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("days"))
    write_days(spark, root)
    wh, feeds = Warehouse(spark, f"{root}/warehouse"), GrowingFeeds(spark, root)
    wh.init()
    for number, batch in enumerate(feeds.batches(), 1):
        feeds.today = number
        run_daily_load(spark, wh, feeds, batch, first=number == 1, rule_set=ALL_RULES)
    return root, wh, feeds


def test_each_day_equals_a_full_rebuild(spark, loaded):
    root, wh, feeds = loaded
    report, seen = {}, set()
    for number, batch in enumerate(feeds.batches(), 1):
        daily = rows_of(wh.day("rep_fraud_daily", batch.batch_date))
        for row in wh.day("rep_fraud_changes", batch.batch_date).collect():
            key = (row["passport"], row["event_type"])
            assert (key in report) == (row["change"] != "added")
            seen.add(row["change"])
            report.pop(key, None)
            if row["change"] != "removed":
                report[key] = tuple(row)[1:]
        assert set(report.values()) == set(daily)
        if number >= 3:
            assert daily == rows_of(FraudModel(spark, root, until=str(batch.batch_date)).fraud_report_all_rules)
    assert {"added", "changed"} <= seen and {key[1] for key in report} == {"1", "2", "3", "4"}


def test_a_day_reads_no_other_old_operations(spark, loaded):
    """The last day reopens no card, so its own operations are all that it reads of them."""
    _, wh, feeds = loaded
    assert wh.spark.read.parquet(wh.path("stg_revised_cards")).isEmpty()
    plan = wh.spark.read.parquet(wh.path("stg_flagged"))
    assert plan.select("trans_id").exceptAll(wh.day("fact_transactions", feeds.batches()[-1].batch_date).select("trans_id")).isEmpty()


def test_without_sequence_rules_a_listed_terminal_reopens_no_card(spark, tmp_path):
    """T3 is used on the first day and listed on the second; only the rules on sequences ask for its city."""
    write_days(spark, str(tmp_path), days=2)
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    run_all_days(spark, wh, TableFeeds(spark, str(tmp_path)))
    assert spark.read.parquet(wh.path("stg_revised_cards")).isEmpty()
    assert rows_of(wh.read("rep_fraud")) == rows_of(FraudModel(spark, str(tmp_path)).fraud_report)


def test_a_days_operations_share_files(spark, loaded):
    """Cards of many buckets were used, and a folder or file for each would cost a small day more than its operations."""
    _, wh, feeds = loaded
    day = wh.day("card_operations", feeds.batches()[0].batch_date)
    assert day.select("bucket").distinct().count() > 3
    assert len(day.inputFiles()) == 1


def test_the_next_day_is_taken_in_while_a_report_is_written(spark, tmp_path, monkeypatch):
    """The second day's report fails after the third day was taken in; what that day left doesn't count in the next run."""
    write_days(spark, str(tmp_path), days=3)
    wh, feeds = Warehouse(spark, f"{tmp_path}/warehouse"), TableFeeds(spark, str(tmp_path))
    write_report, third = daily_load.write_report, feeds.batches()[2].batch_date

    def fail_on_the_second_day(wh, day, *args):
        if day.day == 2:
            for _ in range(600):
                if third in wh.watermarks():
                    raise RuntimeError("stopped")
                time.sleep(0.1)
        return write_report(wh, day, *args)

    monkeypatch.setattr(daily_load, "write_report", fail_on_the_second_day)
    with pytest.raises(RuntimeError, match="stopped"):
        run_all_days(spark, wh, feeds, rule_set=ALL_RULES)
    assert {row.batch_date.day for row in wh.read("meta_ledger").collect()} == {1}
    monkeypatch.undo()
    run_all_days(spark, wh, feeds, rule_set=ALL_RULES)
    model = FraudModel(spark, str(tmp_path))
    assert rows_of(wh.read("rep_fraud")) == rows_of(model.fraud_report_all_rules)
    assert rows_of(wh.read("fact_transactions").select(*FACT_COLUMNS)) == rows_of(model.fact_transactions.select(*FACT_COLUMNS))
