"""Dimension policies against straightforward Python versions over the same snapshots."""

import datetime as dt

from cardwatch.operators import dimensions
from cardwatch.operators.dimensions import TERMINAL_ATTRS
from cardwatch.plans.model import FraudModel


def _snapshots(spark, root):
    m = FraudModel(spark, root)
    rows = m.terminal_rows.collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.batch_date, {}).setdefault(r.terminal_id, set()).add(
            (r.terminal_type, r.terminal_city, r.terminal_address))
    return m, by_day


def test_scd2_matches_walk(spark, odd):
    m, by_day = _snapshots(spark, odd)
    days = sorted(by_day)
    expected = set()
    for tid in {t for d in days for t in by_day[d]}:
        current, start = None, None
        for i, d in enumerate(days):
            vals = by_day[d].get(tid)
            if vals is None:
                value = None
            elif len(vals) == 1:
                value = next(iter(vals))
            else:
                value = current  # several rows on one day: no change
            if value != current or (vals is None and current is not None):
                if current is not None:
                    expected.add((tid, *current, start, d))
                current, start = value, d if value is not None else None
        if current is not None:
            expected.add((tid, *current, start, None))
    got = {tuple(r) for r in dimensions.scd2_history(m.terminal_rows, "terminal_id", TERMINAL_ATTRS)
           .select("terminal_id", *TERMINAL_ATTRS, "valid_from", "valid_to").collect()}
    assert got == expected


def test_changes_by_day_match_sets(spark, odd):
    m, by_day = _snapshots(spark, odd)
    days = sorted(by_day)
    expected = set()
    for prev, cur in zip(days, days[1:]):
        a, b = by_day[prev], by_day[cur]
        both = set(a) & set(b)
        expected.add((cur, len(set(b) - set(a)), sum(a[t] != b[t] for t in both), len(set(a) - set(b)),
                      sum(a[t] == b[t] for t in both)))
    got = {tuple(r) for r in dimensions.snapshot_changes(m.terminal_rows, "terminal_id", TERMINAL_ATTRS).collect()}
    assert got == expected


def test_scd1_daily_steps_equal_history(spark, sf001):
    m = FraudModel(spark, sf001)
    times = {r.batch_date: r.batch_time for r in m.batch_times.collect()}
    days = sorted(times)[:6]
    rows = m.terminal_rows
    schema = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, " \
             "create_dt timestamp_ntz, update_dt timestamp_ntz"
    dim = spark.createDataFrame([], schema)
    from pyspark.sql import functions as F
    for d in days:
        stage = rows.where(F.col("batch_date") == F.lit(d))
        dim, _ = dimensions.scd1_upsert(dim, stage, "terminal_id", TERMINAL_ATTRS,
                                        F.lit(times[d]).cast("timestamp_ntz"))
        dim = spark.createDataFrame(dim.collect(), schema)
    hist = dimensions.scd1_history(rows.where(F.col("batch_date") <= F.lit(days[-1])), "terminal_id",
                                   TERMINAL_ATTRS, m.batch_times)
    assert sorted(dim.collect()) == sorted(hist.collect())
    assert all(r.update_dt.year == 9999 or r.update_dt > dt.datetime(2000, 1, 1) for r in hist.collect())


def test_insert_only_keeps_first_listing(spark, odd):
    m = FraudModel(spark, odd)
    dim = m.terminals_insert_only.collect()
    first = {}
    for r in m.terminal_rows.collect():
        first[r.terminal_id] = min(first.get(r.terminal_id, r.batch_date), r.batch_date)
    assert all(r.batch_date == first[r.terminal_id] for r in dim)
    assert {r.terminal_id for r in dim} == set(first)
