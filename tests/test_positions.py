"""Positions stay exact when one group holds most rows and spans many
partitions and chunks.  Brute force: Python sorting of the collected rows.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotscope.operators.positions import global_rank, rank_by_key, rank_by_time, rank_within


def skewed(spark, n=5000, partitions=16):
    rnd = random.Random(7)
    rows = []
    for seq in range(n):
        batch = "HOT" if rnd.random() < 0.7 else f"B{rnd.randrange(40)}"
        ts = rnd.choice([None] + list(range(200)))
        rows.append((seq * 3, batch, ts))
    df = spark.createDataFrame(rows, "seq long, batch string, ts long")
    return rows, df.repartition(partitions)


def brute(rows, key):
    pos = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g, members in groups.items():
        for i, r in enumerate(sorted(members, key=key)):
            pos[r[0]] = i
    return pos


def test_rank_by_key_across_chunks(spark):
    rows, df = skewed(spark)
    got = {r["seq"]: (r["pos"], r["n"]) for r in
           rank_by_key(df, ["batch"], "seq", "pos", "n", chunk_bits=6).collect()}
    expect = brute(rows, key=lambda r: r[0])
    sizes = {}
    for r in rows:
        sizes[r[1]] = sizes.get(r[1], 0) + 1
    assert {s: p for s, (p, _) in got.items()} == expect
    assert all(n == sizes[b] for (s, (p, n)), b in zip(sorted(got.items()), [r[1] for r in sorted(rows)]))


def test_rank_within_time_order_with_ties_and_nulls(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows, df = skewed(spark)
        order = [F.col("ts").asc_nulls_last(), F.col("seq").asc()]
        got = {r["seq"]: r["pos"] for r in rank_within(df, ["batch"], order, "pos").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    expect = brute(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    assert got == expect


def test_global_rank_is_a_permutation(spark):
    rows, df = skewed(spark)
    got = global_rank(df, [F.col("ts").asc_nulls_last(), F.col("seq").asc()], "rank", "n").collect()
    ranks = sorted(r["rank"] for r in got)
    assert ranks == list(range(len(rows)))
    assert {r["n"] for r in got} == {len(rows)}
    by_rank = [r["seq"] for r in sorted(got, key=lambda r: r["rank"])]
    expect = [r[0] for r in sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, r[0]))]
    assert by_rank == expect


def test_positions_do_not_depend_on_partitioning(spark):
    rows, df = skewed(spark, partitions=1)
    a = {r["seq"]: r["pos"] for r in rank_by_key(df, ["batch"], "seq", "pos").collect()}
    b = {r["seq"]: r["pos"] for r in rank_by_key(df.repartition(13), ["batch"], "seq", "pos").collect()}
    assert a == b


def test_scratch_tables_are_removed_on_request(spark):
    import os

    from lotscope.session import materialize, remove_scratch
    df = materialize(spark.range(10), "scratch-test")
    assert df.count() == 10
    path = df.inputFiles()[0].replace("file:", "")
    assert os.path.exists(path)
    assert remove_scratch(spark) >= 1
    assert not os.path.exists(path)


def test_rank_by_time_with_one_large_group(spark):
    """Missing times come last, and one group holds most rows."""
    import datetime as dt

    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for seq in range(3000):
        batch = "HOT" if rnd.random() < 0.6 else f"B{rnd.randrange(20)}"
        ts = None if rnd.random() < 0.1 else base + dt.timedelta(seconds=rnd.randrange(5000))
        rows.append((seq, batch, ts))
    df = spark.createDataFrame(rows, "seq long, batch string, ts timestamp_ntz").repartition(7)
    got = {r["seq"]: (r["pos"], r["n"]) for r in
           rank_by_time(df, ["batch"], name="pos", count_name="n").collect()}
    expect = brute(rows, key=lambda r: (r[2] is None, r[2] or base, r[0]))
    assert {s: p for s, (p, _) in got.items()} == expect
