"""Streaming jobs equal their batch forms on files replayed as a stream, across restarts.

A far-future sentinel row in a last file moves the watermark past everything, since a
stream closes its windows and deadlines only when event time passes them.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import ads, behavior, feed, logins, orders, payments
from eventide.sources.tables import SCHEMAS, read_table, read_table_stream
from eventide.streaming import (ads_stream, closing_windows, feed_stream, logins_stream, orders_stream, payments_stream,
                                visitor_table)
from eventide.streaming.runner import newest_batch, replay
from tests.conftest import assert_same_rows, data_dir

FAR = 4_000_000_000


def _stage(spark, root, name, frames):
    """Write each DataFrame of ``frames`` as its own file of a landing folder; stream it back."""
    path = os.path.join(root, name)
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(f"{path}/part={i:03d}")
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(path))


def _sentinel(spark, name, row):
    return spark.createDataFrame([row], SCHEMAS[name])


def test_visitor_table_survives_restart(spark):
    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="visitors-")
    log = read_table(spark, tables, "user_behavior")
    first, second = log.where("seq % 2 = 0"), log.where("seq % 2 = 1")
    _stage(spark, root, "user_behavior", [first])
    stream = spark.readStream.schema(SCHEMAS["user_behavior"]).option("recursiveFileLookup", "true").parquet(
        f"{root}/user_behavior")
    q = visitor_table.start_visitor_count_table(stream, f"{root}/table", f"{root}/ck", available_now=True)
    q.awaitTermination()
    second.coalesce(1).write.parquet(f"{root}/user_behavior/part=001")
    q = visitor_table.start_visitor_count_table(stream, f"{root}/table", f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = visitor_table.read_visitor_count_table(spark, f"{root}/table").toPandas()
    assert_same_rows(got, behavior.bloom_visitors_hourly(log).toPandas())


def test_visitor_count_table_query(spark):
    tables = data_dir("sf0.001")
    got = visitor_table.run_visitor_count_table(spark, tables).toPandas()
    assert_same_rows(got, behavior.run_bloom_visitors_hourly(spark, tables).toPandas())


def test_login_stream_equals_event_time_warnings(spark):
    tables = data_dir("odd")
    root = tempfile.mkdtemp(prefix="logins-")
    rows = read_table(spark, tables, "login_events")
    stream = _stage(spark, root, "login_events", [rows, _sentinel(spark, "login_events", (-1, None, "success", FAR, 10**12))])
    q = logins_stream.start_login_warnings(stream, f"{root}/out", f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/out").drop("batch_id").toPandas()
    assert_same_rows(got, logins.login_failures(rows).toPandas())


def test_order_stream_current_status(spark):
    tables = data_dir("odd")
    root = tempfile.mkdtemp(prefix="orders-")
    rows = read_table(spark, tables, "order_events")
    stream = _stage(spark, root, "order_events", [rows, _sentinel(spark, "order_events", (-1, "create", "", FAR, 10**12))])
    q = orders_stream.start_order_status_table(stream, f"{root}/table", f"{root}/ck", available_now=True)
    q.awaitTermination()
    current = (orders_stream.read_order_status_table(spark, f"{root}/table").where("order_id >= 0")
               .select("order_id", "create_ts", "pay_ts", "status").toPandas())
    assert_same_rows(current, orders.order_status(rows).toPandas())


def test_order_stream_emits_timeout_then_correction(spark):
    root = tempfile.mkdtemp(prefix="orders-late-")
    t0 = 1772409600
    first = spark.createDataFrame([(1, "create", "", t0, 0), (2, "create", "", t0 + 10, 1)], SCHEMAS["order_events"])
    clock = spark.createDataFrame([(9, "create", "", t0 + 2000, 2)], SCHEMAS["order_events"])
    late = spark.createDataFrame([(1, "pay", "t", t0 + 1500, 3)], SCHEMAS["order_events"])
    flush = _sentinel(spark, "order_events", (-1, "create", "", FAR, 4))
    stream = _stage(spark, root, "order_events", [first, clock, late, flush])
    q = orders_stream.start_order_status_table(stream, f"{root}/table", f"{root}/ck", available_now=True,
                                               disorder="20 minutes")
    q.awaitTermination()
    rows = spark.read.parquet(f"{root}/table").where("order_id = 1").orderBy("seq_no").collect()
    assert [(r.seq_no, r.status) for r in rows] == [(1, "timeout"), (2, "paid_late")]


def _outcomes(spark, batches, **options):
    """Emitted outcome rows of orders 0 and up, each list of made-up rows being one micro-batch."""
    root = tempfile.mkdtemp(prefix="orders-batches-")
    frames = [spark.createDataFrame(rows, SCHEMAS["order_events"]) for rows in batches]
    stream = _stage(spark, root, "order_events", [*frames, _sentinel(spark, "order_events", (-1, "create", "", FAR, 99))])
    orders_stream.start_order_status_table(stream, f"{root}/table", f"{root}/ck", available_now=True,
                                           **options).awaitTermination()
    rows = spark.read.parquet(f"{root}/table").where("order_id >= 0").orderBy("order_id", "seq_no").collect()
    return [(r.order_id, r.seq_no, r.status, int(r.pay_ts.timestamp()) - T if r.pay_ts else None) for r in rows]


T = 1772409600


def test_an_earlier_pay_that_arrives_later_counts(spark):
    got = _outcomes(spark, [[(1, "create", "", T, 0), (1, "pay", "a", T + 1000, 1)], [(1, "pay", "b", T + 500, 2)]])
    assert got == [(1, 1, "paid", 500)]


def test_repeated_late_pays_change_nothing(spark):
    pay = lambda at, seq: (1, "pay", "a", T + at, seq)
    clock = lambda at, seq: (2, "create", "", T + at, seq)
    got = _outcomes(spark, [[(1, "create", "", T, 0)], [clock(3000, 1)], [pay(4000, 2)], [clock(9000, 3)], [pay(9500, 4)],
                            [clock(20_000, 5)], [pay(19_500, 6)]])
    assert [row for row in got if row[0] == 1] == [(1, 1, "timeout", None), (1, 2, "paid_late", 4000)]


def test_rows_at_the_watermark_are_kept_by_default(spark):
    root = tempfile.mkdtemp(prefix="orders-ascending-")
    # Late rows are judged by the watermark of the batch before the last.
    batches = [[(1, "create", "", T, 0)], [(2, "create", "", T, 1)], [(4, "create", "", T, 2), (3, "create", "", T - 1, 3)],
               [(1, "pay", "a", T + 9, 4), (4, "pay", "c", T + 9, 5)], [(2, "pay", "b", T + 9, 6)]]
    frames = [spark.createDataFrame(rows, SCHEMAS["order_events"]) for rows in batches]
    stream = _stage(spark, root, "order_events", [*frames, _sentinel(spark, "order_events", (-1, "create", "", FAR, 99))])
    orders_stream.start_order_timeouts(stream, f"{root}/paid", f"{root}/late", f"{root}/ck",
                                       available_now=True).awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(f"{root}/paid").collect()) == [1, 2, 4]
    assert spark.read.parquet(f"{root}/late").where("order_id >= 0").count() == 0


def test_every_valid_message_moves_the_feed_watermark(spark):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="feed-clock-")
    hour = T + 3600
    message = lambda offset, user, kind, at: (0, offset, dt.datetime.fromtimestamp(FAR, dt.timezone.utc),
                                              f"{user},7,1,{kind},{at}")
    # Only a purchase moves the clock past the first hour, one batch ahead of the late view.
    batches = [[message(0, 1, "pv", T + 10)], [message(1, 2, "buy", hour + 10)], [message(7, 2, "fav", hour + 11)],
               [message(2, 3, "pv", T + 20)], [message(3, 4, "pv", hour + 20), message(4, 4, "pv", hour + 21)], [message(5, 9, "cart", FAR)],
               [message(6, 9, "cart", FAR + 1)]]
    frames = [spark.createDataFrame(rows, SCHEMAS["behavior_feed"]) for rows in batches]
    stream = _stage(spark, root, "behavior_feed", frames)
    for distinct, counts in ((False, [(hour, 1), (hour + 3600, 2)]), (True, [(hour, 1), (hour + 3600, 1)])):
        out = f"{root}/hourly-{distinct}"
        feed_stream.start_feed_hourly(stream, out, f"{out}-ck", distinct, available_now=True).awaitTermination()
        got = sorted((int(r[0].timestamp()), r[1]) for r in spark.read.parquet(out).drop("batch_id").collect())
        assert got == counts
    feed_stream.start_hot_items_from_feed(stream, f"{root}/rank", f"{root}/rank-ck", available_now=True).awaitTermination()
    last = spark.read.parquet(f"{root}/rank").where(F.unix_seconds("window_end") == hour).collect()
    assert [(r["rank"], r.item_id, r.cnt) for r in last] == [(1, 7, 1)]


def test_reconciliation_stream_equals_batch(spark):
    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="payments-")
    o, r = read_table(spark, tables, "order_events"), read_table(spark, tables, "payment_receipts")
    os_ = _stage(spark, root, "order_events", [o, _sentinel(spark, "order_events", (-1, "pay", "zz-o", FAR, 10**12))])
    rs_ = _stage(spark, root, "payment_receipts", [r, _sentinel(spark, "payment_receipts", ("zz-r", "card", FAR, 10**12))])
    q = payments_stream.start_reconciliation(os_, rs_, f"{root}/rec", f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = (spark.read.parquet(f"{root}/rec").where(~F.col("tx_id").startswith("zz-"))
           .select("tx_id", "order_id", "pay_ts", "pay_channel", "receipt_ts", "status").toPandas())
    assert_same_rows(got, payments.reconcile_payments(o, r).toPandas())


def test_click_cap_stream_equals_batch(spark):
    tables = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="clicks-")
    clicks = read_table(spark, tables, "ad_clicks")
    stream = _stage(spark, root, "ad_clicks", [clicks, _sentinel(spark, "ad_clicks", (-1, -1, None, None, FAR, 10**12))])
    q = ads_stream.start_click_cap(stream, f"{root}/pass", f"{root}/black", f"{root}/ck", available_now=True)
    q.awaitTermination()
    passed = spark.read.parquet(f"{root}/pass").where("user_id >= 0").drop("batch_id")
    assert_same_rows(passed.toPandas(), ads.ad_clicks_within_cap(clicks).toPandas())
    warned = spark.read.parquet(f"{root}/black").drop("batch_id")
    assert_same_rows(warned.toPandas(), ads.ad_blacklist(clicks).toPandas())


def test_feed_ingest_routes_every_message_once(spark):
    tables = data_dir("odd")
    root = tempfile.mkdtemp(prefix="feed-")
    q = feed_stream.start_feed_ingest(read_table_stream(spark, tables, "behavior_feed"), f"{root}/typed",
                                      f"{root}/quarantine", f"{root}/ck", available_now=True)
    q.awaitTermination()
    batch = feed.ingest_behavior_feed(read_table(spark, tables, "behavior_feed"))
    typed = spark.read.parquet(f"{root}/typed").drop("batch_id")
    assert_same_rows(typed.toPandas(), batch.where("status = 'valid'").drop("status").toPandas())
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == batch.where("status != 'valid'").count()


def test_feed_rankings_close_each_window_once(spark):
    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="feed-rank-")
    q = feed_stream.start_hot_items_from_feed(read_table_stream(spark, tables, "behavior_feed"), f"{root}/rank",
                                              f"{root}/ck", available_now=True)
    q.awaitTermination()
    rank = spark.read.parquet(f"{root}/rank")
    assert rank.groupBy("window_end", "rank").count().where("count > 1").count() == 0


def test_marketing_stream_closes_windows(spark):
    from eventide.plans import marketing
    from eventide.streaming import windows_stream

    root = tempfile.mkdtemp(prefix="marketing-")
    t0 = 1772409600000
    # Made-up app events, a minute apart, then a far-future row to close every window.
    rows = [(f"u{i}", "INSTALL", "store", t0 + i * 60_000, i) for i in range(5)]
    rows.append(("u9", "UNINSTALL", "store", t0 + 1000, 9))
    events = spark.createDataFrame(rows, SCHEMAS["marketing_events"])
    stream = _stage(spark, root, "marketing_events",
                    [events, _sentinel(spark, "marketing_events", ("z", "INSTALL", "zz", FAR * 1000, 99))])
    q = windows_stream.start_window_counts(windows_stream.marketing_by_channel_stream(stream), f"{root}/out",
                                           f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/out").where("channel = 'store'").drop("batch_id")
    assert_same_rows(got.toPandas(), marketing.marketing_by_channel(events).toPandas())


def test_ad_click_window_stream_equals_batch_over_batches(spark):
    from eventide.streaming import windows_stream

    root = tempfile.mkdtemp(prefix="ad-windows-")
    clicks = read_table(spark, data_dir("odd"), "ad_clicks")
    # Three interleaved micro-batches; a disorder wider than the data drops nothing,
    # and a far-future click closes every window.
    parts = [clicks.where(F.col("seq") % 3 == i) for i in range(3)]
    far = _sentinel(spark, "ad_clicks", (-1, -1, "far", "far", FAR, 10**12))
    stream = _stage(spark, root, "ad_clicks", [*parts, far])
    counts = windows_stream.ad_clicks_by_province_stream(stream, disorder="3650 days")
    q = windows_stream.start_window_counts(counts, f"{root}/out", f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/out").where(F.col("province").isNull() | (F.col("province") != "far"))
    assert_same_rows(got.drop("batch_id").toPandas(), ads.ad_clicks_by_province(clicks).toPandas())


def test_order_timeouts_stream_splits_outputs(spark):
    tables = data_dir("odd")
    root = tempfile.mkdtemp(prefix="order-timeouts-")
    rows = read_table(spark, tables, "order_events")
    stream = _stage(spark, root, "order_events", [rows, _sentinel(spark, "order_events", (-1, "create", "", FAR, 10**12))])
    q = orders_stream.start_order_timeouts(stream, f"{root}/paid", f"{root}/timeout", f"{root}/ck",
                                           disorder="1 hour", available_now=True)
    q.awaitTermination()
    got = (spark.read.parquet(f"{root}/paid").unionByName(spark.read.parquet(f"{root}/timeout"))
           .where("order_id >= 0").drop("batch_id"))
    assert_same_rows(got.toPandas(), orders.order_timeouts(rows).toPandas())


@pytest.mark.parametrize("parts", [1, 5])
def test_login_warnings_by_arrival_do_not_depend_on_the_cut(spark, parts):
    rows = read_table(spark, data_dir("odd"), "login_events").persist()
    root = replay(rows, "seq", lambda stream, root: logins_stream.start_login_warnings_by_arrival(
        stream, f"{root}/warnings", f"{root}/ck", available_now=True), parts)
    found = spark.read.parquet(f"{root}/warnings").drop("batch_id").toPandas()
    assert_same_rows(found, logins.login_failures_by_arrival(rows).toPandas())


def test_capped_counts_write_each_window_once_and_the_blacklist(spark):
    rows = read_table(spark, data_dir("sf0.001"), "ad_clicks").persist()
    root = replay(rows, "seq", lambda stream, root: closing_windows.start_capped_province_counts(
        stream, root, f"{root}/ck", available_now=True), 3)
    counts = spark.read.parquet(f"{root}/counts")
    assert counts.select("batch_id").distinct().count() > 1
    assert counts.groupBy("window_end", "province").count().where("count > 1").count() == 0
    assert_same_rows(spark.read.parquet(f"{root}/blacklist").drop("batch_id").toPandas(), ads.ad_blacklist(rows).toPandas())


def test_visits_of_the_topic_are_counted_and_closed_hours_leave_the_state(spark):
    messages = read_table(spark, data_dir("odd"), "behavior_feed").persist()
    root = replay(messages, "broker_ts", lambda stream, root: feed_stream.start_visits(
        stream, root, f"{root}/ck", available_now=True), 3)
    first, repeats = (spark.read.parquet(f"{root}/{name}") for name in ("first", "repeats"))
    views = first.select("window_end").unionAll(repeats.select("window_end")).groupBy("window_end").agg(F.count("*").alias("pv"))
    assert_same_rows(views.toPandas(), feed.feed_page_views_hourly(messages).toPandas())
    counted = first.groupBy("window_end").agg(F.max("uv").alias("most"), F.count("*").alias("n"), F.countDistinct("uv").alias("d"))
    assert counted.where("most <> n or n <> d").count() == 0
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == feed.ingest_behavior_feed(messages).where("status <> 'valid'").count()
    newest = spark.read.parquet(f"{root}/carry").agg(F.max("newest")).first()[0]
    assert newest_batch(spark, f"{root}/visitors").where(F.col("end_s") <= newest).count() == 0


def test_visitor_table_reads_small_files_together(spark, tmp_path):
    log = spark.range(60).selectExpr("id AS user_id", "id AS item_id", "1 AS category_id", "'pv' AS behavior", "id * 100 AS epoch_s",
                                     "id AS seq")
    log.repartition(6).write.parquet(f"{tmp_path}/user_behavior.parquet")
    table = visitor_table.visitor_count_table(spark, str(tmp_path))
    assert {row["window_end"].timestamp(): row["uv"] for row in table.collect()} == {3600: 36, 7200: 24}
    assert all("batch_id=0" in file for file in table.inputFiles())


def test_login_warnings_share_a_state_among_users(spark, tmp_path):
    users = logins_stream.USER_GROUPS * 2
    rows = spark.range(users * 2).selectExpr(f"id % {users} AS user_id", "'10.0.0.1' AS ip", "'fail' AS event_type", "0L AS epoch_s",
                                             "id AS seq")
    rows.write.parquet(f"{tmp_path}/log")
    query = logins_stream.start_login_warnings_by_arrival(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/log"),
                                                          f"{tmp_path}/warnings", f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/warnings").count() == users
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= logins_stream.USER_GROUPS
