"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import os
import random
import subprocess
import sys

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.bitmap import bitmap_offset
from eventide.operators.arrival import order_ranges, prior_max, running_total
from eventide.operators.cap import cap_crossings, within_cap
from eventide.operators.joins import interval_join
from eventide.operators.neighbours import next_match, previous_rows
from eventide.operators.ranking import top_n
from eventide.operators.sliding import sliding_window_aggregate


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_sliding_windows_equal_brute_force(spark):
    rnd = random.Random(7)
    # Keys include a null key and one hot key; times include negatives and window boundaries.
    data = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]), rnd.randint(-40, 200), rnd.randint(0, 9))
            for _ in range(400)]
    data += [("edge", 0, 1), ("edge", 10, 1), ("edge", 29, 1)]
    df = spark.createDataFrame(data, "k string, t long, v long")
    size, slide = 30, 5
    got = sliding_window_aggregate(df, ["k"], "t", size, slide, sums={"s": F.col("v")}, block_ends=6)
    expected = {}
    for k, t, v in data:
        start = t - (t % slide)
        for s in range(start - size + slide, start + 1, slide):
            c, tot = expected.get((k, s), (0, 0))
            expected[(k, s)] = (c + 1, tot + v)
    want = sorted(((k, s, s + size, c, tot) for (k, s), (c, tot) in expected.items()), key=repr)
    assert _rows(got, ["k", "window_start", "window_end", "cnt", "s"]) == want


def test_sliding_windows_respect_first_accepted_end(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["x", "y"]), rnd.randint(0, 120), rnd.choice([None, rnd.randint(0, 150)]))
            for _ in range(300)]
    df = spark.createDataFrame(data, "k string, t long, m long")
    size, slide = 20, 5
    got = sliding_window_aggregate(df, ["k"], "t", size, slide, min_end="m", block_ends=4)
    expected = {}
    for k, t, m in data:
        start = t - (t % slide)
        for s in range(start - size + slide, start + 1, slide):
            if m is None or s + size >= m:
                expected[(k, s + size)] = expected.get((k, s + size), 0) + 1
    assert _rows(got, ["k", "window_end", "cnt"]) == sorted(((k, e, c) for (k, e), c in expected.items()), key=repr)


def test_prior_max_over_ranges_equals_running_max(spark):
    rnd = random.Random(11)
    seqs = sorted(rnd.sample(range(0, 5000), 300))
    data = [(s, rnd.randint(0, 1000)) for s in seqs]
    data += [(seqs[10], data[10][1])]  # a copy sharing an arrival position
    df = spark.createDataFrame(data, "seq long, v long")
    got = dict(((s, v), w) for s, v, w in prior_max(df, ["seq"], F.col("v"), "w", rows_per_range=16)
               .select("seq", "v", "w").collect())
    for s, v in data:
        earlier = [x for t, x in data if t < s]
        assert got[(s, v)] == (max(earlier) if earlier else None)


def test_running_total_over_ranges(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["g1", "g2", "hot"]), s, rnd.randint(0, 3)) for s in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(data, "g string, seq long, v long")
    got = running_total(df, ["g"], "seq", F.col("v"), "tot", order_ranges(df, "seq", 20))
    for g, s, tot in got.select("g", "seq", "tot").collect():
        assert tot == sum(v for h, t, v in data if h == g and t <= s)


def test_previous_rows_across_blocks(spark):
    rnd = random.Random(2)
    data = [(rnd.choice([1, 2, 2, 2, 3]), rnd.randint(0, 300), i) for i in range(400)]
    df = spark.createDataFrame(data, "u long, t long, seq long")
    got = previous_rows(df, ["u"], [F.col("t"), F.col("seq")], F.floor(F.col("t") / 7), 2, ["seq"])
    ordered = {}
    for u, t, s in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        ordered.setdefault(u, []).append(s)
    for u, s, p1, p2 in got.select("u", "seq", "prev1_seq", "prev2_seq").collect():
        seq = ordered[u]
        i = seq.index(s)
        assert p1 == (seq[i - 1] if i >= 1 else None)
        assert p2 == (seq[i - 2] if i >= 2 else None)


def test_next_match_across_blocks(spark):
    rnd = random.Random(9)
    data = [(rnd.choice([10, 20, 20]), rnd.randint(0, 500), i, rnd.choice(["create", "pay", "other"]))
            for i in range(300)]
    df = spark.createDataFrame(data, "o long, t long, seq long, kind string")
    got = next_match(df, ["o"], ["t", "seq"], F.floor(F.col("t") / 50), F.col("kind") == "pay", [], "nxt")
    for o, t, s, n in got.select("o", "t", "seq", "nxt.seq").collect():
        later = sorted((tt, ss) for oo, tt, ss, kk in data if oo == o and kk == "pay" and (tt, ss) > (t, s))
        assert n == (later[0][1] if later else None)


def test_interval_join_equals_all_pairs(spark):
    rnd = random.Random(11)
    # One hot key, a null key, null times, negative times and pairs exactly on both bounds.
    left = [(rnd.choice(["a", "hot", "hot", None]), rnd.choice([None, *range(-20, 60)]), i) for i in range(150)]
    right = [(rnd.choice(["a", "hot", "hot", "b", None]), rnd.choice([None, *range(-30, 70)]), i) for i in range(150)]
    left += [("edge", 10, 1000), ("edge", 10, 1000)]
    right += [("edge", 5, 2000), ("edge", 13, 2001), ("edge", 4, 2002), ("edge", 14, 2003)]
    ldf = spark.createDataFrame(left, "k string, lt long, lid long")
    rdf = spark.createDataFrame(right, "k string, rt long, rid long")
    want = sorted(((lk, lt, lid, rt, rid) for lk, lt, lid in left for rk, rt, rid in right
                   if lk is not None and lk == rk and lt is not None and rt is not None and lt - 5 <= rt <= lt + 3),
                  key=repr)
    for bucket in (None, 1, 3, 100):
        got = interval_join(ldf, rdf, "k", "lt", "rt", -5, 3, bucket=bucket)
        assert _rows(got, ["k", "lt", "lid", "rt", "rid"]) == want


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 7), (1, "d", 1), (2, "z", 1)],
                               "w long, key string, cnt long")
    got = _rows(top_n(df, ["w"], [F.col("cnt").desc(), F.col("key").asc()], 3), ["w", "rank", "key"])
    assert got == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "z")]


def test_cap_passes_first_rows_in_arrival_order(spark):
    rows = [(1, i) for i in range(105)] + [(2, i) for i in range(100)] + [(1, 3)]  # (1, 3) is a copy
    df = spark.createDataFrame(rows, "g long, seq long")
    passed = within_cap(df, ["g"], ["seq"], 100)
    assert passed.where("g = 1").count() == 100 and passed.where("g = 2").count() == 100
    over = cap_crossings(df, ["g"], ["seq"], 100).collect()
    assert [(r.g, r.seq) for r in over] == [(1, 99)]


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(1,), (543462,), (9223372036854775807,), (-12,)], "u long")
    got = [r.o for r in df.select(bitmap_offset("u").alias("o")).collect()]
    minus_twelve = ((45 * 61 + 49) * 61 + 50) % (1 << 29)
    assert got == [49, 398203944, 206843804, minus_twelve]
    small = [r.o for r in df.select(bitmap_offset("u", 64).alias("o")).collect()]
    assert all(0 <= o < 64 for o in small)


def test_window_helpers_keep_plans_distributed(spark):
    df = spark.createDataFrame(pd.DataFrame({"k": ["a"] * 50, "t": range(50)}))
    plan = sliding_window_aggregate(df, ["k"], "t", 20, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan
    w = Window.partitionBy("k").orderBy("t")
    assert df.withColumn("r", F.row_number().over(w)).count() == 50


def test_tasks_of_sliding_windows_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    df = spark.createDataFrame(pd.DataFrame({"k": ["a"] * 500, "t": range(500)}))
    for rows, tasks in ((500, 50), (1000, 100)):
        counts = sliding_window_aggregate(df, ["k"], "t", 20, 5, sizing=spark.range(rows))
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_one_distant_position_leaves_ranges_balanced(spark):
    from eventide.operators import arrival

    rows = spark.range(20_000).select(F.col("id").alias("seq")).union(spark.range(1).selectExpr("1000000000000000 AS seq"))
    for per_range in (1000, 100):
        ranged = rows.select("seq", arrival.order_ranges(rows, "seq", per_range).alias("r"))
        sizes = [r["count"] for r in ranged.groupBy("r").count().collect()]
        assert max(sizes) < 2000 and len(sizes) > 12
        assert ranged.groupBy("r").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("r").selectExpr(
            "hi < lead(lo) over (order by r) ok").where("not ok").count() == 0


def test_local_session_without_a_checkpoint_folder_gets_one(tmp_path):
    # A session of its own process, as the setting belongs to the whole context.
    code = ("from eventide.session import checkpoint_root, get_session, materialize\n"
            "spark = get_session(master='local[1]', shuffle_partitions=1)\n"
            "root = checkpoint_root(spark)\n"
            "assert root == checkpoint_root(spark)\n"
            "assert materialize(spark.range(3)).count() == 3\n")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                          env={**os.environ, "PYTHONPATH": os.getcwd()})
    assert done.returncode == 0, done.stderr
