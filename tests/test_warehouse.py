"""The day-by-day warehouse load: agreement with the whole-history model, and restarts."""

from pyspark.sql import functions as F

from cardwatch.functions import batch_date_of
from cardwatch.plans.daily_load import (Batch, LoadInterrupted, STEPS, TableFeeds, load_summary, run_all_days,
                                        run_daily_load)
from cardwatch.plans.model import FraudModel
from cardwatch.plans.recovery import recover_operations
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sinks.tables import write_batch_partition
from cardwatch.sources.transactions import parses_when_mended
from tests.helpers import rows_of

DAYS = 4
TABLES = ("fact_transactions", "fact_passport_blacklist", "dim_terminals", "dim_clients", "dim_accounts",
          "dim_cards", "meta_watermark", "rep_fraud", "rep_fraud_daily", "meta_ledger", "stg_quarantine")


def _load(spark, root, path, stops=False):
    wh = Warehouse(spark, path)
    wh.init()
    feeds = TableFeeds(spark, root)
    batches = feeds.batches()[:DAYS]
    for i, b in enumerate(batches):
        if stops:
            def stop(step, day, at=STEPS[(i + 2) % len(STEPS)]):
                if step == at:
                    raise LoadInterrupted(step)
            try:
                run_daily_load(spark, wh, feeds, b, first=(i == 0), on_step=stop)
            except LoadInterrupted:
                pass
        run_daily_load(spark, wh, feeds, b, first=(i == 0))
        if stops:
            assert run_daily_load(spark, wh, feeds, b, first=(i == 0))["skipped"]
    return wh, batches


def test_daily_load_equals_model_and_survives_restarts(spark, sf001, tmp_path):
    clean, batches = _load(spark, sf001, str(tmp_path / "clean"))
    last = str(batches[-1].batch_date)
    m = FraudModel(spark, sf001, until=last)
    assert rows_of(clean.read("fact_transactions").select(*m.fact_transactions.columns)) == rows_of(
        m.fact_transactions)
    assert rows_of(clean.read("fact_passport_blacklist")) == rows_of(m.fact_passport_blacklist)
    assert rows_of(clean.read("rep_fraud")) == rows_of(m.fraud_report)
    wm = clean.read("meta_watermark").where(F.col("batch_date") > F.lit("2000-01-01"))
    assert rows_of(wm.select("batch_date", "watermark_after")) == rows_of(
        m.watermark_history.select("batch_date", "watermark_after"))

    restarted, _ = _load(spark, sf001, str(tmp_path / "restarted"), stops=True)
    for name in TABLES:
        assert rows_of(restarted.read(name)) == rows_of(clean.read(name)), name
    assert rows_of(load_summary(restarted)) == rows_of(load_summary(clean))


def test_empty_tables_cost_few_jobs(spark, tmp_path):
    """Every load begins by making sure of some thirty tables."""
    def last_job():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)

    spark.range(1).collect()
    before = last_job()
    wh = Warehouse(spark, str(tmp_path / "empty"))
    wh.init()
    assert wh.read("fact_transactions").isEmpty() and wh.read("rep_fraud").isEmpty()
    assert last_job() - before < 20


def test_daily_report_covers_the_chosen_rules(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "rules"))
    wh.init()
    feeds = TableFeeds(spark, sf001)
    first = feeds.batches()[0]
    run_daily_load(spark, wh, feeds, first, first=True, rule_set=(1, 2, 3, 4))
    report = rows_of(wh.read("rep_fraud"))
    assert report == rows_of(FraudModel(spark, sf001, until=str(first.batch_date)).fraud_report_all_rules)
    assert report != rows_of(FraudModel(spark, sf001, until=str(first.batch_date)).fraud_report)


class Delivered(TableFeeds):
    """Feeds with a chosen list of delivered files."""

    def __init__(self, spark, root, batches):
        super().__init__(spark, root)
        self._delivered = batches

    def batches(self):
        return self._delivered


def test_files_that_arrive_late_are_loaded(spark, sf001, tmp_path):
    one, two, three = TableFeeds(spark, sf001).batches()[:3]
    whole, late = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "late"))
    run_all_days(spark, whole, Delivered(spark, sf001, [one, two, three]))
    day = two.batch_date
    run_all_days(spark, late, Delivered(spark, sf001, [one, Batch(day, None, two.terminals_file, None), three]))
    # The files loaded before are gone from the folder by now.
    arrived = Delivered(spark, sf001, [Batch(day, two.transactions_file, None, two.blacklist_file)])
    assert not run_all_days(spark, late, arrived)[0]["skipped"]
    assert run_all_days(spark, late, arrived)[0]["skipped"]

    for name in ("dim_terminals", "dim_clients", "meta_ledger"):
        columns = [c for c in whole.read(name).columns if c != "create_dt"]
        assert rows_of(late.read(name).select(columns)) == rows_of(whole.read(name).select(columns)), name
    for name, key in (("fact_transactions", "trans_id"), ("fact_passport_blacklist", "passport_num")):
        expected, got = (rows_of(wh.read(name).select(key)) for wh in (whole, late))
        assert expected and not expected - got, name
        assert all(n == expected.get(k, n) for k, n in got.items()), name
    last = late.read("rep_fraud_daily").where(F.col("batch_date") == F.lit(three.batch_date)).drop("batch_date")
    assert rows_of(last) == rows_of(late.read("rep_fraud"))
    assert len(rows_of(late.read("rep_fraud"))) >= len(rows_of(whole.read("rep_fraud"))) > 0


def test_recovery_leaves_only_rows_that_are_still_wrong(spark, sf001, tmp_path):
    """On a warehouse whose quarantine holds the rejected rows of all days."""
    wh, model = Warehouse(spark, str(tmp_path / "recovery")), FraudModel(spark, sf001)
    wh.init()
    rejected = model.quarantine.withColumn("batch_date", batch_date_of("source_file"))
    write_batch_partition(rejected, wh.path("stg_quarantine"))
    recover_operations(model, wh)
    left = rows_of(wh.read("stg_quarantine"))
    assert left == rows_of(rejected.where(~parses_when_mended())) != rows_of(rejected)
