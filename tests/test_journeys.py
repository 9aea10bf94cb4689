"""Shopper journeys with one very busy user, cut into small blocks, against the reference SQL."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide.plans import event_table, journeys, journeys_sql, logins, marketing, marketing_sql
from tests.conftest import assert_same_rows, duck_over_frames


@pytest.fixture(scope="module")
def log() -> pd.DataFrame:
    """A third of all rows belong to user 1, who is active for days and buys most items."""
    source = random.Random(4)
    rows = []
    for _ in range(3000):
        user = source.choice([1, 1, source.randrange(2, 60), source.randrange(2, 60)])
        at = source.choice([source.randrange(0, 400_000, 600), source.randrange(5000), 86_399, 86_400])
        rows.append((user, source.randrange(70), source.choice(["pv", "pv", "cart", "buy", "buy", None, "PV"]),
                     None if source.random() < 0.02 else at, len(rows)))
    frame = pd.DataFrame(rows + rows[:50], columns=["user_id", "item_id", "behavior", "epoch_s", "seq"])
    return frame.astype({"epoch_s": "Int64"})


def _table(spark, frame, schema):
    rows = frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)
    return spark.createDataFrame(list(rows), schema).repartition(4)


LOG = "user_id long, item_id long, behavior string, epoch_s long, seq long"


def test_sessions_cross_blocks(spark, log):
    found = journeys.user_sessions(_table(spark, log, LOG), block_s=3600).toPandas()
    assert_same_rows(found, duck_over_frames({"user_behavior": log}).sql(journeys_sql.USER_SESSIONS_SQL).df())
    assert found["events"].sum() == log["epoch_s"].notna().sum()


def test_sessions_run_through_whole_blocks(spark):
    # One visit over three blocks, of a known and of an unknown user, then another in the last block.
    times = [3000, 4000, 5500, 7100, 7300, 7300, 9900]
    log = pd.DataFrame([(user, at % 7, "pv", at, at) for user in (8, None) for at in times],
                       columns=["user_id", "item_id", "behavior", "epoch_s", "seq"]).astype({"user_id": "Int64"})
    found = journeys.user_sessions(_table(spark, log, LOG), block_s=3600).toPandas()
    assert_same_rows(found, duck_over_frames({"user_behavior": log}).sql(journeys_sql.USER_SESSIONS_SQL).df())
    assert sorted(found["events"]) == [1, 1, 6, 6]


@pytest.mark.parametrize("basket_block", [3, 1000])
def test_large_baskets_are_paired_in_blocks(spark, log, basket_block):
    found = journeys.items_bought_together(_table(spark, log, LOG), basket_block=basket_block).toPandas()
    assert_same_rows(found, duck_over_frames({"user_behavior": log}).sql(journeys_sql.ITEMS_BOUGHT_TOGETHER_SQL).df())


def test_funnel_counts_the_same_second_and_skips_earlier_steps(spark):
    rows = [(1, 5, "pv", 10), (1, 5, "cart", 10), (1, 5, "buy", 9), (2, 5, "cart", 8), (2, 5, "pv", 9), (2, 5, "buy", 9),
            (3, 5, "buy", 9), (4, 5, "PV", 1), (4, 6, "pv", 1), (4, 6, "pv", None), (4, 6, "buy", None)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, epoch_s long")
    assert sorted(map(tuple, journeys.item_purchase_funnel(log).collect())) == [(5, 2, 1, 1, 0.5), (6, 1, 0, 0, 0.0)]


def test_purchases_are_credited_across_blocks(spark, log):
    events = log.assign(behavior=log["behavior"].map({"pv": "INSTALL", "buy": "PURCHASE", "cart": "UNINSTALL"}),
                        channel=log["item_id"].map(lambda i: None if i % 5 == 0 else f"c{i % 4}"),
                        epoch_ms=log["epoch_s"].fillna(7) * 1000)[["user_id", "behavior", "channel", "epoch_ms", "seq"]]
    table = _table(spark, events, "user_id long, behavior string, channel string, epoch_ms long, seq long")
    found = marketing.purchases_by_install_channel(table, block_ms=3_600_000).toPandas()
    expected = duck_over_frames({"marketing_events": events}).sql(marketing_sql.PURCHASES_BY_INSTALL_CHANNEL_SQL).df()
    assert_same_rows(found, expected)
    assert found["purchases"].sum() == (events["behavior"] == "PURCHASE").sum()


def test_deliveries_add_up_to_one_run(spark, tmp_path):
    source = random.Random(8)
    rows = [(source.randrange(3), source.randrange(3), source.choice([None, 4, 5]), source.choice([None, "pv", "PV"]),
             source.choice([None, 7, 8]), seq) for seq in range(400)]
    source.shuffle(rows)
    log = spark.createDataFrame(rows + rows[:40], "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long")
    whole = event_table.behavior_log_deduplicated(log)
    table = str(tmp_path / "events")
    for part in range(3):
        event_table.add_delivery(log.where(F.pmod(F.hash("seq"), F.lit(3)) == part), table, f"day{part}")
    added = event_table.read_events(spark, table).toPandas()
    assert_same_rows(added, whole.toPandas())
    untimed = [row for row in rows + rows[:40] if row[4] is None]
    assert event_table.read_quarantine(spark, table).count() == len(untimed)
    assert added["copies"].sum() == len(rows) + 40 - len(untimed)
    again = event_table.behavior_log_deduplicated(whole.drop("copies"))
    assert_same_rows(again.toPandas(), whole.withColumn("copies", F.lit(1).cast("long")).toPandas())
    with pytest.raises(AnalysisException):
        event_table.add_delivery(log, table, "day1")


def test_takeovers_cross_blocks_and_need_an_unbroken_run(spark):
    # Made-up logins: seconds and outcomes of three accounts.
    tries = {1: [(3595, "fail"), (3598, "fail"), (3601, "fail"), (3602, "success"), (3603, "success")],
             2: [(10, "fail"), (20, "fail"), (30, None), (31, "fail"), (32, "success")],
             3: [(0, "fail"), (1, "fail"), (2, "fail"), (60, "success")]}
    rows = [(user, "10.0.0.1", kind, at, user * 10 + n) for user, found in tries.items() for n, (at, kind) in enumerate(found)]
    table = spark.createDataFrame(rows, "user_id long, ip string, event_type string, epoch_s long, seq long")
    assert [(r.user_id, r.seq, r.first_fail_ts.timestamp()) for r in logins.login_takeovers(table).selectExpr(
        "user_id", "seq", "first_fail_ts").collect()] == [(1, 13, 3595.0)]
