"""Physical plans: no cartesian products, no Python in the hot path, scans pruned and filtered."""

from cardwatch.plans.daily_load import TableFeeds
from cardwatch.plans.model import FraudModel


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_python(spark, sf001):
    m = FraudModel(spark, sf001)
    for df in (m.fraud_report, m.fraud_report_all_rules, m.transaction_mart):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_day_file_filter_reaches_the_scan(spark, sf001):
    feeds = TableFeeds(spark, sf001)
    day = feeds.batches()[1]
    plan = _plan(feeds.transactions(day.transactions_file))
    assert "PushedFilters" in plan and "source_file" in plan
