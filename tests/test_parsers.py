"""Log and message parsing on made-up lines, including broken ones."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans.feed import ingest_behavior_feed
from eventide.sources.feed import parse_behavior_messages, render_behavior_messages

UTC = dt.timezone.utc


def _feed(spark, values):
    ts = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)
    rows = [(0, i, ts, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    return {r.kafka_offset: r for r in parse_behavior_messages(df).collect()}


def test_feed_messages(spark):
    base = 1772409600  # 2026-03-02 00:00:00 UTC, the broker time of every made-up message
    values = [
        f"1,2,3,pv,{base}",
        f"+1,-2,3,,{base}",
        f"1,2,3,pv,{base + 3601}",
        f"1,2,3,pv,{base + 3600}",
        None, "", f"1,2,3,pv", f"1,2,3,pv,{base},x", f" 1,2,3,pv,{base}", f"1,2,3,pv,{base}\r",
        f"1,2,99999999999,pv,{base}", f"1,2,3,pv,{base * 1000}", f"a,2,3,pv,{base}",
        f"1,2,3,p,v,{base}",
    ]
    got = _feed(spark, values)
    assert got[0].status == "valid" and got[0].user_id == 1 and got[0].behavior == "pv"
    assert got[1].status == "valid" and got[1].item_id == -2 and got[1].behavior == ""
    assert got[2].status == "future" and got[2].epoch_s == base + 3601
    assert got[3].status == "valid"
    for bad in range(4, 11):
        assert got[bad].status == "malformed" and got[bad].user_id is None
    assert got[11].status == "future"
    assert got[12].status == "malformed" and got[13].status == "malformed"


def test_rendered_messages_parse_back(spark):
    rows = [(1, 2, 3, "pv", 1772409600, 0), (-5, 7, None, "buy", 1772409601, 1), (9, 9, 9, None, None, 2)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, "
                                      "epoch_s long, seq long")
    values = [r.value for r in render_behavior_messages(log).collect()]
    assert values == ["1,2,3,pv,1772409600", "-5,7,,buy,1772409601", "9,9,9,,"]
    ts = dt.datetime(2026, 3, 2, tzinfo=UTC)
    msgs = spark.createDataFrame([(0, i, ts, v) for i, v in enumerate(values)],
                                 "kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    back = ingest_behavior_feed(msgs).orderBy("kafka_offset").collect()
    assert (back[0].user_id, back[0].item_id, back[0].category_id, back[0].behavior, back[0].epoch_s) == rows[0][:5]
    assert back[1].status == "malformed" and back[2].status == "malformed"


def test_text_logs_keep_broken_lines_apart(spark, tmp_path):
    from eventide.sources.tables import SCHEMAS
    from eventide.sources.text_logs import TEXT_LOGS, read_text_log

    # Made-up records: one good line of each log, then one cut short and one with a word for a number.
    good = {"ad_clicks": "5,6,north,port,1700000000", "login_events": "5,10.0.0.1,fail,1700000000",
            "order_events": "5,create,,1700000000", "payment_receipts": "t5,card,1700000000"}
    for name in TEXT_LOGS:
        (tmp_path / f"{name}.csv").write_text(f"{good[name]}\n7,8\n{good[name][:-10]}soon\n")
        rows = read_text_log(spark, str(tmp_path / f"{name}.csv"), name).orderBy("seq").collect()
        assert [r.broken for r in rows] == [None, "7,8", f"{good[name][:-10]}soon"]
        assert rows[0].epoch_s == 1_700_000_000
        assert rows[0].__fields__[:-1] == [c.split()[0] for c in SCHEMAS[name].split(", ")]


def test_text_logs_know_no_quotes_and_are_written_apart(spark, tmp_path):
    from eventide.sources.tables import order_events
    from eventide.sources.text_logs import ingest_event_logs, write_event_logs

    # Made-up lines: quotes are text, every comma divides, and numbers are plain integers.
    orders = ['1,"pay",t1,5', '2,"a,b",t2,5', "3,,,-7", "4,pay, t4 ,5 ", "", "99999999999999999999,pay,t,5", "5,pay,t5,6,"]
    lines = {"order_events": spark.createDataFrame(list(enumerate(orders)), "seq long, line string"),
             "payment_receipts": spark.createDataFrame([(3, "t1,,8"), (3, "t1,,8")], "seq long, line string")}
    rows = sorted(((r.log, r.seq, r.status, r.order_id, r.event_type, r.tx_id, r.pay_channel, r.epoch_s)
                   for r in ingest_event_logs(lines).collect()), key=lambda row: row[:2])
    assert rows[0] == ("order_events", 0, "ok", 1, '"pay"', "t1", None, 5)
    assert rows[2] == ("order_events", 2, "ok", 3, "", "", None, -7)
    assert [row[1:] for row in rows if row[2] == "malformed"] == [(n, "malformed", *[None] * 5) for n in (1, 3, 4, 5, 6)]
    assert rows[7:] == [("payment_receipts", 3, "ok", None, None, "t1", "", 8)] * 2
    write_event_logs(lines, str(tmp_path / "out"), str(tmp_path / "broken"))
    assert sorted(r.order_id for r in order_events(spark, str(tmp_path / "out")).collect()) == [1, 3]
    broken = spark.read.parquet(str(tmp_path / "broken")).orderBy("seq").collect()
    assert [(r.log, r.seq, r.line) for r in broken] == [("order_events", n, orders[n]) for n in (1, 3, 4, 5, 6)]
