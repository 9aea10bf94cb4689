"""Plan checks: every analysis plans as distributed Spark operators.

No analysis may pair every row with every row, and none runs Python.
"""

from __future__ import annotations

import pytest

from eventide import session
from eventide.jobs import all_jobs
from eventide.sources.tables import user_behavior
from tests.conftest import data_dir

# These run a stream to completion; their result is a table read.
SKIP = {"visitor_count_table", "capped_ad_clicks_stream", "marketing_total_stream", "feed_repeat_visits",
        "login_failures_by_arrival_stream"}


@pytest.mark.parametrize("name", sorted(set(all_jobs()) - SKIP))
def test_plan_is_distributed(spark, name):
    df = all_jobs()[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(op in plan for op in ("MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython", "ArrowEvalPython"))


def test_scans_prune_columns_and_push_filters(spark):
    plan = all_jobs()["hot_items"](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "EqualTo(behavior,pv)" in plan


@pytest.mark.parametrize("name", ["hot_items", "item_leaderboard_text", "item_view_counts_sliding", "item_window_mean_time"])
def test_sliding_windows_keep_their_tasks_small(spark, name):
    # Spark merges no partitions that were dealt by number.
    plan = all_jobs()[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", ["item_view_counts_sliding", "item_leaderboard_text", "item_window_mean_time", "traffic_hourly",
                                  "user_sessions"])
def test_large_logs_get_more_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    plan = all_jobs()[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    tasks = -(-user_behavior(spark, data_dir("sf0.001")).count() // 100)
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", ["item_view_counts_sliding", "item_window_mean_time", "item_leaderboard_text"])
def test_views_of_items_are_counted_in_small_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    plan = all_jobs()[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    tasks = -(-user_behavior(spark, data_dir("sf0.001")).count() // 100)
    dealt = [line for line in plan.splitlines() if "hashpartitioning(item_id" in line and "_pane" in line]
    assert dealt and all(f", {tasks}), REPARTITION_BY_NUM" in line for line in dealt)


@pytest.mark.parametrize("name", ["item_view_counts_sliding", "item_window_mean_time", "item_leaderboard_text"])
def test_views_from_large_logs_are_dealt_without_sorting(spark, monkeypatch, name):
    # Spark writes rows as they come to 200 tasks at most; for more, it sorts a whole file split in memory.
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    plan = all_jobs()[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert user_behavior(spark, data_dir("sf0.001")).count() > 200
    dealt = [line for line in plan.splitlines() if "hashpartitioning(item_id" in line and "_pane" in line]
    assert dealt and all(", 200), REPARTITION_BY_NUM" in line for line in dealt)


def test_interval_join_keys_on_time_buckets(spark):
    plan = all_jobs()["matched_payments"](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    join_lines = [line for line in plan.splitlines() if "Join" in line and "tx_id" in line]
    assert join_lines and all("_bkt" in line for line in join_lines)
