"""The skew-proof building blocks equal their plain definitions when a single
key holds most rows and the scans really are split into many chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetdesk.operators import changes as C, ranking, state


def test_carry_last_across_chunks_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for order in range(1, 400):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 6)  # key 1 is hot
        value = rng.choice([None, rng.randint(0, 9)])
        rows.append((key, order, rng.random() < 0.5, value))
    df = spark.createDataFrame(rows, "k long, o long, named boolean, v long")
    setter = F.when(F.col("named"), F.struct(F.col("v").alias("v")))
    got = state.carry_last(df, "k", "o", {"x": setter}, chunk=7)
    result = {(r.k, r.o): (r.x_before, r.x_after) for r in got.collect()}
    last: dict[int, tuple] = {}
    for key, order, named, value in sorted(rows, key=lambda r: r[1]):
        before = last.get(key)
        if named:
            last[key] = (value,)
        after = last.get(key)
        got_before, got_after = result[(key, order)]
        assert (None if got_before is None else (got_before.v,)) == before
        assert (None if got_after is None else (got_after.v,)) == after


def test_prior_running_max_across_chunks(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 1000)) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.m for r in C.prior_running_max(df, "o", "v", "m", chunk=5).collect()}
    running = None
    for order, value in rows:
        assert got[order] == running
        running = value if running is None else max(running, value)


def test_numbering_splits_a_hot_leading_key(spark):
    rows = [(1, i) for i in range(3000)] + [(k, 0) for k in range(2, 50)]
    df = spark.createDataFrame(rows, "a long, b long")
    numbered = ranking.consecutive_numbers(df, ["a", "b"], "n", partitions=6)
    per_partition = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_partition) < 3000
    got = sorted((r.a, r.b, r.n) for r in numbered.collect())
    assert [n for _, _, n in got] == list(range(1, len(rows) + 1))
    positions = ranking.positions_in_group(df, ["a"], ["b"], "pos", partitions=6)
    assert all(r.pos == r.b + 1 for r in positions.filter("a = 1").collect())
