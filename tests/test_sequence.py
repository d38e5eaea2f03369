"""The range-segmented sequence operators agree with a plain window, including across segment cuts."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import sequence
from cardwatch.operators.rules import collapse_operations
from cardwatch.operators.sequence import number_rows, with_previous


def _frame(spark, seed=3, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one group holds about half of all rows, so it must span many segments
        g = "hot" if rng.random() < 0.5 else f"g{rng.randint(0, 40)}"
        t = rng.randint(0, 5000)
        amt = None if rng.random() < 0.05 else rng.randint(1, 20)
        city = None if rng.random() < 0.1 else rng.choice(["A", "B", "C"])
        rows.append((g, "p", t, amt, city, i))
    return spark.createDataFrame(rows, "g string, p string, t int, amt int, city string, id int").dropDuplicates(
        ["g", "p", "t", "amt", "city"])


def test_with_previous_matches_window(spark):
    df = _frame(spark)
    got = with_previous(df, ("g", "p"), ("t", "amt", "city"), ("amt", "city"), num_segments=17)
    w = Window.partitionBy("g", "p").orderBy(F.col("t").asc_nulls_last(), F.col("amt").asc_nulls_last(),
                                             F.col("city").asc_nulls_last())
    exp = df.select("*", F.lag("amt").over(w).alias("prev_amt"), F.lag("city").over(w).alias("prev_city"),
                    (F.row_number().over(w) > 1).alias("has_prev"))
    cols = ["id", "prev_amt", "prev_city", "has_prev"]
    assert sorted(got.select(*cols).collect()) == sorted(exp.select(*cols).collect())


def test_number_rows_matches_window(spark):
    df = _frame(spark, seed=11)
    got = number_rows(df, ("g",), ("t", "id"), "seq", num_segments=13)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_last(), F.col("id").asc_nulls_last())
    exp = df.select("id", F.row_number().over(w).alias("seq"))
    assert sorted(got.select("id", "seq").collect()) == sorted(exp.collect())


def test_more_operations_are_collapsed_in_more_parts(spark, monkeypatch):
    """All operations are on one card. No task gets many more than it may sort, and grouping happens only once dealt out."""
    monkeypatch.setattr(sequence, "SEGMENT_ROWS", 100)
    start = dt.datetime(2026, 4, 1)
    mart = spark.createDataFrame(
        [("card", "passport", start + dt.timedelta(minutes=i // 2), 5, "city", str(i), "SUCCESS", "client", "name", "phone")
         for i in range(4000)],
        "card_num string, passport_num string, trans_date timestamp_ntz, amt int, terminal_city string, trans_id string, "
        "oper_result string, client_id string, fio string, phone string")
    got = collapse_operations(mart, sequence.segments_for(spark, 4000))
    sizes = [row["ops"] for row in got.select(F.spark_partition_id().alias("part"), "ops").groupBy("part").agg(
        F.sum("ops").alias("ops")).collect()]
    assert len(sizes) > 30 and sum(sizes) == 4000 and max(sizes) < 250
    assert got.count() == 2000
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_windows_sort_in_as_many_parts_as_there_are_segments(spark):
    """With more segments than the session has partitions, no task may sort several segments' worth of rows."""
    df, keys = _frame(spark), (("g", "p"), ("t", "amt", "city"))
    for rows in (with_previous(df, *keys, ("amt",), num_segments=40), number_rows(df, *keys, num_segments=40)):
        assert rows.select(F.spark_partition_id()).distinct().count() > 8


def test_the_last_row_of_a_segment_is_found_without_a_sort(spark):
    """A task that reads many segments would otherwise hold all their rows in memory."""
    df, keys = _frame(spark), (("g", "p"), ("t", "amt", "city"))
    for rows in (with_previous(df, *keys, ("amt",), num_segments=17), number_rows(df, *keys, num_segments=17)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
