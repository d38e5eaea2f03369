"""The fraud rules on a hand-built case per rule and edge."""

import pytest

from cardwatch.operators import report
from cardwatch.plans.model import FraudModel
from tests.fixture_tables import EXPECTED_DEFAULT, EXPECTED_SEQUENCE, write_fixture


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))
    write_fixture(spark, root)
    return FraudModel(spark, root)


def _report(df):
    return {(r.passport, r.event_type): (r.event_dt, r.fio) for r in df.collect()}


def test_mart_keeps_known_cards_spending_only(model):
    mart = model.transaction_mart.collect()
    assert len(mart) == 9
    unknown_terminal = [r for r in mart if r.terminal == "T9"]
    assert len(unknown_terminal) == 1 and unknown_terminal[0].terminal_city is None
    assert all(r.card_num.endswith(" ") for r in mart)


def test_default_report(model):
    rows = model.fraud_report.collect()
    assert _report(model.fraud_report) == EXPECTED_DEFAULT
    assert all(r.report_dt == r.event_dt for r in rows)


def test_all_rules_report(model):
    assert _report(model.fraud_report_all_rules) == {**EXPECTED_DEFAULT, **EXPECTED_SEQUENCE}


def test_midnight_of_expiry_is_still_valid(model):
    flagged = {r.trans_id: r for r in model.flagged().collect()}
    assert flagged["901"].expired is False
    assert flagged["902"].expired is True


def test_first_operation_compares_with_1000(model):
    seq = {(r.trans_date.minute, r.card_num.strip()): r for r in model.sequence.collect()}
    first = seq[(0, "0000 0000 0000 0007")]
    assert first.previous_amt == 1000 and first.amount_drop == 100 and first.city_changed is False


def test_sequence_for_clients_leaves_out_who_they_are(model):
    flagged, sequence = model.checked_operations(holders=False)
    assert not {"client_id", "fio", "phone"} & set(sequence.columns)
    assert not {"trans_id", "terminal", "passport_valid_to", "acc_valid_to"} & set(flagged.columns)
    clients = {r.client_id: (r.event_types, r.operations) for r in report.suspicious_clients(flagged, sequence).collect()}
    assert clients == {"2": (["1"], 1), "3": (["1", "2"], 2), "4": (["1"], 1), "6": (["3", "4"], 3)}
