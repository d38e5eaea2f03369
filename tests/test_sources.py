"""Reading transactions files and writing the report export."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.sinks.tables import export_report_csv, read_report_csv
from cardwatch.sources.bank import key_ending_predicates
from cardwatch.sources.transactions import parse_transactions, quarantine_transactions, read_transactions_csv


def test_transactions_csv_round_trip(spark, tmp_path):
    # made-up operations for the test, including malformed rows
    text = ("trans_id;transaction_date;amount;card;oper_type;oper_result;terminal\n"
            "007;2021-03-02 10:00:00;1046,40;0000 0000 0000 0001 ;PAYMENT;SUCCESS;T1\n"
            "008;2021-03-02 10:00:01;12;0000 0000 0000 0001;payment;REJECT;T1\n"
            "009;02.03.2021 10:00:00;5;0000 0000 0000 0001;PAYMENT;SUCCESS;T1\n"
            "010;2021-02-30 10:00:00;5;0000 0000 0000 0001;PAYMENT;SUCCESS;T1\n"
            "011;2021-03-02 10:00:02;1.5;0000 0000 0000 0001;PAYMENT;SUCCESS;T1\n"
            "012;2021-03-02 10:00:03;;0000 0000 0000 0001;PAYMENT;SUCCESS;\n")
    path = tmp_path / "transactions_02032021.txt"
    path.write_text(text, encoding="utf-8")
    raw = read_transactions_csv(spark, str(path))
    ok = {r.trans_id: r for r in parse_transactions(raw).collect()}
    assert set(ok) == {"007", "008", "012"}
    assert ok["007"].amt == Decimal("1046.40") and ok["007"].card_num.endswith(" ")
    assert ok["007"].batch_date == dt.date(2021, 3, 2)
    assert ok["008"].oper_type == "payment"
    assert ok["012"].amt is None and ok["012"].terminal is None
    bad = {r.trans_id: r.reason for r in quarantine_transactions(raw).collect()}
    assert bad == {"009": "bad_date", "010": "bad_date", "011": "bad_amount"}


def test_report_export_format(spark, tmp_path):
    rows = [(dt.datetime(2021, 3, 2, 23, 57, 59), "0000 000002", "L2 F2 ", None, "1",
             dt.datetime(2021, 3, 2, 23, 57, 59))]
    report = spark.createDataFrame(rows, "event_dt timestamp_ntz, passport string, fio string, phone string, "
                                         "event_type string, report_dt timestamp_ntz")
    out = export_report_csv(report, str(tmp_path), "report_2021-03-02_235759")
    lines = open(out, encoding="utf-8").read().splitlines()
    assert lines[0] == ",event_dt,passport,fio,phone,event_type,report_dt"
    assert lines[1] == "0,2021-03-02 23:57:59,0000 000002,L2 F2 ,,1,2021-03-02 23:57:59"
    back = read_report_csv(spark, out).collect()
    assert back[0].row_index == 0 and back[0].fio == "L2 F2 " and back[0].phone is None


def test_empty_report_export_is_header_only(spark, tmp_path):
    empty = spark.createDataFrame([], "event_dt timestamp_ntz, passport string, fio string, phone string, "
                                      "event_type string, report_dt timestamp_ntz")
    out = export_report_csv(empty, str(tmp_path), "report_empty")
    assert open(out, encoding="utf-8").read() == ",event_dt,passport,fio,phone,event_type,report_dt\n"
    assert read_report_csv(spark, out).where(F.col("row_index").isNotNull()).count() == 0


def test_key_endings_read_each_row_once(spark):
    keys = spark.createDataFrame([("4081 17",), ("4081 20 ",), ("40817x",), ("7",), ("",), (None,)], "card string")
    for digits, others in ((1, 3), (2, 4)):
        assert keys.where(key_ending_predicates("card", digits)[-1]).count() == others
    assert sum(keys.where(part).count() for part in key_ending_predicates("card")) == keys.count()
