"""The analyses by name, with how their results are written."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import ads, behavior, event_table, feed, journeys, logins, marketing, orders, payments, weblog
from eventide.streaming import closing_windows, feed_stream, logins_stream, visitor_table

# Results written as one folder per status value.
SPLIT_BY_STATUS = {"order_status", "order_status_as_written", "order_timeouts", "order_timeouts_stream",
                   "reconcile_payments", "ingest_behavior_feed", "ingest_access_log", "late_access_events",
                   "late_feed_messages"}


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` runner of the analysis modules, by name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (behavior, journeys, event_table, feed, weblog, marketing, ads, logins, orders, payments, visitor_table,
                   closing_windows, feed_stream, logins_stream):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[len("run_"):]] = fn
    return dict(sorted(jobs.items()))
