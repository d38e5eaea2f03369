"""Versions of clients and accounts, and the report that judges operations by those of their day."""

import datetime as dt

from cardwatch.plans.bank_history import dated_report, load_extracts
from cardwatch.plans.model import FraudModel
from cardwatch.plans.warehouse import Warehouse
from tests.fixture_tables import EXPECTED_DEFAULT, write_fixture
from tests.helpers import rows_of


def day(number):
    return dt.date(2021, 3, number)


def test_renewals_count_from_their_day_on(spark, tmp_path):
    root = str(tmp_path / "raw")
    write_fixture(spark, root)
    model, wh = FraudModel(spark, root), Warehouse(spark, str(tmp_path / "warehouse"))
    wh.init()

    def extract(client_2, account_3):
        """Extracts in which client 2's passport and account A3 end on these days; A1 is left out of later ones."""
        clients = spark.createDataFrame([(*row[:6], client_2 if row[0] == "2" else row[6], *row[7:]) for row in model.clients.collect()],
                                        model.clients.schema)
        accounts = [(row[0], account_3 if row[0] == "A3" else row[1], *row[2:]) for row in model.accounts.collect()
                    if row[0] != "A1" or account_3]
        return clients, spark.createDataFrame(accounts, model.accounts.schema)

    def found():
        return {(r.passport, r.event_type): (r.event_dt, r.fio) for r in dated_report(model, wh).collect()}

    load_extracts(wh, day(1), *extract(day(2), day(1)))
    assert found() == EXPECTED_DEFAULT

    # Renewed a day after the operations: what was found stays.
    load_extracts(wh, day(2), *extract(day(2), day(1)))
    load_extracts(wh, day(3), *extract(None, None))
    assert found() == EXPECTED_DEFAULT
    kept = {name: rows_of(wh.read(name)) for name in ("hist_clients", "hist_accounts")}
    assert [sum(rows.values()) for rows in kept.values()] == [7 + 1, 7 + 1]
    for number, ends in ((2, (day(2), day(1))), (1, (day(2), day(1))), (3, (None, None))):
        load_extracts(wh, day(number), *extract(*ends))
    assert {name: rows_of(wh.read(name)) for name in kept} == kept

    # Renewed on the operations' day: client 2's are right, and those on A3 are only found by the blacklist.
    load_extracts(wh, day(2), *extract(None, None))
    assert found() == {key: value for key, value in EXPECTED_DEFAULT.items() if key not in (("0000 000002", "1"), ("0000 000003", "2"))}
