"""Physical-plan shape of the flagship: broadcast joins, early top-N cut, hash aggregates,
no Python, and a fixed number of shuffles."""

from decklens.plans import usage_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf_dir):
    plan = _plan(usage_jobs.top_cards(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert plan.count("WindowGroupLimit") == 2
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning") == 4
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_daily_usage_has_two_shuffles(spark, sf_dir):
    plan = _plan(usage_jobs.daily_card_usage(spark, sf_dir))
    # The dedup of submissions and the final sum; per-deck work is row-local.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan
