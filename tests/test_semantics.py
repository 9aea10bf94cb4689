"""Job semantics on small made-up logs: boundaries, ties, copies and late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.plans import ads, behavior, logins, orders, payments

BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long"
LOGINS = "user_id long, ip string, event_type string, epoch_s long, seq long"
ORDERS = "order_id long, event_type string, tx_id string, epoch_s long, seq long"
RECEIPTS = "tx_id string, pay_channel string, epoch_s long, seq long"
CLICKS = "user_id long, ad_id long, province string, city string, epoch_s long, seq long"
T0 = 1558430800


def test_login_warnings_by_arrival_and_event_time(spark):
    # Made-up logins: one account interrupted by a success, one with failures two seconds apart.
    rows = [(52, "p", "success", T0 + 3, 10), (52, "p", "fail", T0 + 90, 11), (52, "q", "fail", T0 + 60, 12),
            (52, "q", "fail", T0 + 61, 13), (52, "p", "success", T0 + 75, 14), (52, "r", "fail", T0 + 91, 15),
            (9, "s", "fail", T0 + 30, 16), (9, "s", "fail", T0 + 32, 17)]
    df = spark.createDataFrame(rows, LOGINS)
    by_arrival = sorted((r.first_seq, r.last_seq) for r in logins.login_failures_by_arrival(df).collect())
    assert by_arrival == [(11, 12), (12, 13), (16, 17)]
    by_time = sorted((r.first_seq, r.last_seq) for r in logins.login_failures(df).collect())
    assert by_time == [(11, 15), (12, 13)]


def test_login_bursts_overlap(spark):
    rows = [(1, None, "fail", T0 + i, i) for i in range(4)] + [(1, None, None, T0 + 5, 9), (1, None, "fail", T0 + 6, 10)]
    df = spark.createDataFrame(rows, LOGINS)
    got = sorted((r.first_seq, r.last_seq, r.fails) for r in logins.login_failure_bursts(df).collect())
    assert got == [(0, 2, 3), (1, 3, 3)]


def test_stream_drops_rows_behind_watermark(spark):
    rows = [(1, "x", "fail", 100, 0), (1, "x", "fail", 94, 1), (1, "x", "fail", 95, 2), (1, "x", "fail", 101, 3)]
    df = spark.createDataFrame(rows, LOGINS)
    dropped = [(r.seq, r.lag_s) for r in logins.dropped_login_events(df).collect()]
    assert dropped == [(1, 6)]
    warned = sorted((r.first_seq, r.last_seq) for r in logins.login_failures_stream(df).collect())
    assert warned == [(0, 3)]


def test_order_deadlines(spark):
    rows = [(1, "create", "", 0, 0), (1, "pay", "t1", 899, 1),
            (2, "create", "", 0, 2), (2, "pay", "t2", 900, 3),
            (3, "create", "", 0, 4),
            (4, "pay", "t4", 50, 5),
            (5, "pay", "t5", 10, 6), (5, "create", "", 20, 7),
            (6, "create", "", 100, 8), (6, "create", "", 100, 8), (6, "pay", "t6", 100, 9)]
    df = spark.createDataFrame(rows, ORDERS)
    status = {r.order_id: r.status for r in orders.order_status(df).collect()}
    assert status == {1: "paid", 2: "paid_late", 3: "timeout", 4: "create_not_found", 5: "paid", 6: "paid"}
    written = {r.order_id: r.status for r in orders.order_status_as_written(df).collect()}
    assert written[2] == "paid"
    timeouts = sorted((r.order_id, r.status) for r in orders.order_timeouts(df).collect())
    assert timeouts == [(1, "paid"), (2, "timeout"), (3, "timeout"), (5, "timeout"), (6, "paid"), (6, "paid")]


def test_streamed_order_status_corrects_late_payment(spark):
    rows = [(1, "create", "", 0, 0), (2, "create", "", 0, 1), (1, "pay", "a", 1000, 2), (2, "pay", "b", 90000, 3),
            (3, "create", "", 0, 4)]
    got = sorted((r.order_id, r.seq_no, r.status) for r in orders.order_status_stream(spark.createDataFrame(rows, ORDERS)).collect())
    # Order 3's create arrives after times up to 90000 were seen, so the stream drops it.
    assert got == [(1, 1, "timeout"), (1, 2, "paid_late"), (2, 1, "timeout"), (2, 2, "create_not_found")]


def test_reconciliation_bounds(spark):
    pays = [(i, "pay", f"t{i}", 100, i) for i in range(6)] + [(9, "pay", "", 100, 9), (10, "pay", None, 100, 10)]
    recs = [("t0", "card", 97, 0), ("t1", "card", 105, 1), ("t2", "card", 96, 2), ("t3", "card", 106, 3),
            ("t4", "card", 104, 4), ("t4", "bank", 100, 5), ("zz", "card", 1, 6)]
    o, r = spark.createDataFrame(pays, ORDERS), spark.createDataFrame(recs, RECEIPTS)
    got = sorted((x.tx_id, x.status) for x in payments.reconcile_payments(o, r).collect())
    assert got == [("t0", "matched"), ("t1", "matched"), ("t2", "unmatched_pay"), ("t2", "unmatched_receipt"),
                   ("t3", "unmatched_pay"), ("t3", "unmatched_receipt"), ("t4", "matched"), ("t5", "unmatched_pay"),
                   ("zz", "unmatched_receipt")]
    pairs = sorted((x.tx_id, x.receipt_ts.second) for x in payments.matched_payments(o, r).collect())
    assert [p[0] for p in pairs] == ["t0", "t2", "t4"]


def test_click_cap_resets_at_midnight(spark):
    midnight = 1772409600
    rows = [(1, 7, "p", "c", midnight - 200 + i, i) for i in range(101)]
    rows += [(1, 7, "p", "c", midnight + i, 1000 + i) for i in range(100)]
    df = spark.createDataFrame(rows, CLICKS)
    assert ads.ad_clicks_within_cap(df).count() == 200
    warned = ads.ad_blacklist(df).collect()
    assert [(w.seq, str(w.day)) for w in warned] == [(100, "2026-03-01")]
    summary = {str(r.day): (r.clicks, r.passed, r.dropped, r.blacklisted) for r in ads.daily_cap_summary(df).collect()}
    assert summary == {"2026-03-01": (101, 100, 1, 1), "2026-03-02": (100, 100, 0, 0)}


def test_visits_copies_and_bitmap_collisions(spark):
    hour = 1772409600
    rows = [(1, 1, 1, "pv", hour + 1, 10), (1, 1, 1, "pv", hour + 1, 10), (2, 1, 1, "pv", hour + 2, 11),
            (3, 1, 1, "PV", hour + 3, 12), (2, 1, 1, "pv", hour + 3600, 13)]
    log = spark.createDataFrame(rows, BEHAVIOR)
    running = sorted((r.seq, r.uv) for r in behavior.running_visitors(log).collect())
    assert running == [(10, 1), (11, 2), (13, 1)]
    repeats = [r.seq for r in behavior.repeat_visits(log).collect()]
    assert repeats == [10]
    tiny = sorted(r.uv for r in behavior.bloom_visitors_hourly(log, bits=1).collect())
    assert tiny == [1, 1]


def test_hot_items_window_boundaries(spark):
    rows = [(1, 5, 1, "pv", 3600, 0), (1, 6, 1, "pv", 3600, 1), (1, 6, 1, "pv", 3899, 2), (1, 7, 1, "pv", 3900, 3)]
    got = behavior.hot_items(spark.createDataFrame(rows, BEHAVIOR), n=2)
    first = [(r.rank, r.item_id, r.cnt) for r in got.where(F.col("window_end") == F.timestamp_seconds(F.lit(3900)))
             .orderBy("rank").collect()]
    assert first == [(1, 6, 2), (2, 5, 1)]
    assert got.select("window_end").distinct().count() == 13


def test_messages_with_extreme_times_fail_no_feed_job(spark):
    from eventide.plans import feed

    at = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    good = int(at.timestamp())
    rows = [(0, 0, at, f"1,2,3,pv,{-2**63}"), (0, 1, at, f"1,2,3,pv,{2**63 - 1}"), (0, 2, at, f"1,2,3,pv,{good}"),
            (0, 3, at, f"1,2,3,pv,{2**63}")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    assert [r.status for r in feed.ingest_behavior_feed(df).orderBy("kafka_offset").collect()] == [
        "valid", "future", "valid", "malformed"]
    assert feed.feed_page_views_hourly(df).collect()[0].pv == 1
    assert feed.feed_unique_visitors_hourly(df).collect()[0].uv == 1
    assert feed.hot_items_from_feed(df).count() == 12
    assert feed.late_feed_messages(df).count() == 4


def test_every_view_updates_the_visitor_count(spark):
    rows = [(4, 1, 1, "pv", 50, 7), (5, 1, 1, "pv", 40, 8), (4, 1, 1, "pv", 60, 9), (6, 1, 1, "cart", 61, 10),
            (6, 1, 1, "pv", 3700, 11), (5, 1, 1, "pv", 30, 12)]
    got = behavior.visitor_count_updates(spark.createDataFrame(rows, BEHAVIOR)).orderBy("seq").collect()
    assert [(r.seq, r.first_visit, r.uv) for r in got] == [(7, True, 1), (8, True, 2), (9, False, 2), (11, True, 1),
                                                           (12, False, 2)]
