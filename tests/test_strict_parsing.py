"""Deliberately malformed times and amounts end in quarantine and stop nothing."""

import datetime as dt

from cardwatch.functions import parse_decimal_comma, parse_timestamp


def test_malformed_values_are_null(spark):
    good = dt.datetime(2026, 4, 1, 23, 59, 59)
    times = [("2026-04-01 23:59:59", good), ("2026-04-01 23:59:59\n", None), ("2026-04-01 23:59:59\r", None),
             ("2026-02-30 10:00:00", None), ("2026-04-01T10:00:00", None), (" 2026-04-01 10:00:00", None), ("", None), (None, None)]
    rows = spark.createDataFrame([(n, t) for n, (t, _) in enumerate(times)], "n int, t string")
    assert [r[0] for r in rows.orderBy("n").select(parse_timestamp("t")).collect()] == [e for _, e in times]

    amounts = [("12,50", "12.50"), ("12", "12.00"), ("12\n", None), ("12,5\r\n", None), ("+1", None), ("1.5", None), (None, None)]
    rows = spark.createDataFrame([(n, a) for n, (a, _) in enumerate(amounts)], "n int, a string")
    got = [r[0] for r in rows.orderBy("n").select(parse_decimal_comma("a").cast("string")).collect()]
    assert got == [e for _, e in amounts]
