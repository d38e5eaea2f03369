"""Daily loads that carry changed and deleted terminals and refuse values that are too long."""

import datetime as dt

import pytest

from cardwatch.plans.changes import fitted
from cardwatch.plans.daily_load import LoadInterrupted, TableFeeds, run_daily_load
from cardwatch.plans.warehouse import Warehouse
from tests.helpers import rows_of

#: Made-up terminals per day. T1 moves on the third day, T2 is missing on the second, T3 has too long a type then.
TERMINALS = {1: [("T1", "POS", "North"), ("T2", "ATM", "South" + " " * 40), ("T3", "ATM", "East"), ("T4", "x" * 11, "West")],
             2: [("T1", "POS", "North"), ("T3", "x" * 11, "Centre"), ("T5", "POS", "A"), ("T5", "POS", "B")],
             3: [("T1", "POS", "South"), ("T2", "ATM", "South"), ("T5", "POS", "A")]}
#: Made-up operations: card 1 in North and South, and one whose id is too long on the second day's last minute.
OPERATIONS = [("1", 1, "2026-04-01 10:00:00", "T1"), ("2", 1, "2026-04-01 11:00:00", "T2"),
              ("3" * 21, 2, "2026-04-02 23:59:00", "T1"), ("4", 3, "2026-04-02 23:58:00", "T1"), ("5", 3, "2026-04-03 09:00:00", "T2")]
COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "create_dt", "update_dt", "deleted")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("changes"))
    frames = {
        "card_transactions": ([(i, f"transactions_0{day}042026.txt", time, "5", "0000 0000 0000 0001", "PAYMENT", "SUCCESS", terminal)
                               for i, day, time, terminal in OPERATIONS],
                              "trans_id string, source_file string, transaction_date string, amount string, card string, "
                              "oper_type string, oper_result string, terminal string"),
        "terminal_snapshots": ([(f"terminals_0{day}042026.xlsx", *row, None) for day, rows in TERMINALS.items() for row in rows],
                               "source_file string, terminal_id string, terminal_type string, terminal_city string, "
                               "terminal_address string"),
        "passport_blacklist": ([], "source_file string, entry_dt date, passport_num string"),
        "bank_clients": ([("1", "L", "F", None, None, "0000 000001", None, None)],
                         "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
                         "passport_num string, passport_valid_to date, phone string"),
        "bank_accounts": ([("A1", None, "1")], "account_num string, valid_to date, client string"),
        "bank_cards": ([("0000 0000 0000 0001 ", "A1", None, None)],
                       "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def load(spark, root, path, stop_at=None):
    wh, feeds = Warehouse(spark, path), TableFeeds(spark, root)
    wh.init()

    def stop(step, day):
        if step == stop_at:
            raise LoadInterrupted(step)

    for number, batch in enumerate(feeds.batches()):
        for hook in (stop, None) if stop_at else (None,):
            try:
                run_daily_load(spark, wh, feeds, batch, first=number == 0, rule_set=(1, 2, 3, 4), on_step=hook, carry_changes=True)
            except LoadInterrupted:
                pass
    return wh


def test_terminals_change_vanish_and_return(spark, root, tmp_path):
    wh = load(spark, root, str(tmp_path / "clean"))
    day = {n: dt.date(2026, 4, n) for n in (1, 2, 3)}
    never, first = dt.datetime(9999, 12, 31), dt.datetime(2026, 4, 1)
    second, third = dt.datetime(2026, 4, 2, 23, 59), dt.datetime(2026, 4, 3, 9)
    terminals = {n: sorted(map(tuple, wh.day("snap_terminals", day[n]).select(*COLUMNS).collect())) for n in day}
    south = "South" + " " * 25
    assert terminals[1] == [("T1", "POS", "North", first, never, False), ("T2", "ATM", south, first, never, False),
                            ("T3", "ATM", "East", first, never, False)]
    assert terminals[2] == [("T1", "POS", "North", first, never, False), ("T2", "ATM", south, first, never, True),
                            ("T3", "ATM", "East", first, never, False)]
    assert terminals[3] == [("T1", "POS", "South", first, third, False), ("T2", "ATM", "South", first, third, False),
                            ("T3", "ATM", "East", first, never, True), ("T5", "POS", "A", third, never, False)]
    # The refused operation moved the watermark past the one that came a day later.
    assert wh.stored_watermark(day[3]) == second
    assert rows_of(wh.read("fact_transactions").select("trans_id")) == {("1",): 1, ("2",): 1, ("5",): 1}
    assert rows_of(wh.read("stg_refused").select("table_name", "column_name")) == {
        ("terminal_snapshots", "terminal_type"): 2, ("card_transactions", "trans_id"): 1}
    # With T1 in South by now, no operation changes the city any more.
    assert len(wh.day("rep_fraud_daily", day[2]).collect()) == 1 and wh.read("rep_fraud").isEmpty()

    for step in ("dimensions", "report"):
        again = load(spark, root, str(tmp_path / step), stop_at=step)
        for name in ("snap_terminals", "snap_clients", "snap_cards", "stg_refused", "fact_transactions", "rep_fraud_daily"):
            assert rows_of(again.read(name)) == rows_of(wh.read(name)), name


def test_spaces_beyond_the_width_are_cut(spark):
    rows = spark.createDataFrame([("abc  ", "x"), ("abcd", "x"), ("ab", "yz"), (None, None), ("   d", "yz")], "a string, b string")
    assert [tuple(r) for r in fitted(rows, {"a": 3, "b": 1}).collect()] == [
        ("abc", "x", None), ("abc", "x", "a"), ("ab", "y", "b"), (None, None, None), ("   ", "y", "a")]
