"""The current report and its export are replaced in a single step."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import export_report_csv, read_report_csv

TIME = dt.datetime(2026, 4, 1)


def report(spark, *passports):
    return spark.createDataFrame([(TIME, passport, None, None, "1", TIME) for passport in passports], schemas.REPORT)


def test_readers_keep_the_old_report_until_the_new_one_is_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init()
    assert wh.read("rep_fraud").isEmpty()
    wh.replace_report(report(spark, "a", "b"))
    old = wh.read("rep_fraud")
    with pytest.raises(Exception, match="stopped"):
        wh.replace_report(report(spark, "c").withColumn("fio", F.raise_error(F.lit("stopped")).cast("string")))
    assert {row.passport for row in wh.read("rep_fraud").collect()} == {"a", "b"}
    wh.replace_report(report(spark, "c"))
    assert [row.passport for row in wh.read("rep_fraud").collect()] == ["c"]
    assert old.count() == 2
    wh.init()
    assert wh.read("rep_fraud").count() == 1


def test_export_is_one_file_that_replaces_an_earlier_one(spark, tmp_path):
    for passports in (("a", "b"), ("c",), ()):
        path = export_report_csv(report(spark, *passports), str(tmp_path), "report_1")
        assert path == f"{tmp_path}/report_1.csv" and os.path.isfile(path)
        assert [row.passport for row in read_report_csv(spark, path).collect()] == list(passports)
        assert [name for name in os.listdir(tmp_path) if not name.startswith(".")] == ["report_1.csv"]
