"""Streams survive increments, stops and restarts; exports parse and round
trip.  Export lines and readings here are made up for the tests, apart from
the split copies of the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotscope.operators.curves import hourly_buckets
from lotscope.schema import READINGS_SCHEMA
from lotscope.sources.exports import parse_exports
from lotscope.sources.readings import load_readings, read_table
from lotscope.streaming import jobs as sj


def split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files cut by ``key`` ranges, then
    return the file paths in order."""
    bounded = df.withColumn("__p", F.pmod(F.xxhash64(key), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        bounded.filter(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(src_files, inbox, upto):
    """Expose the first ``upto`` files in the stream's input folder."""
    for i, path in enumerate(src_files[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_time_trend_stream_restarts(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="trend-")
    raw = read_table(spark, sf_mid, "readings")
    files = split_into_files(raw, os.path.join(work, "src"), 6, "seq")
    # Replay a chunk of rows again later, as a late duplicate delivery.
    raw.limit(500).coalesce(1).write.parquet(os.path.join(work, "src", "again"))
    files.append(os.path.join(work, "src", "again"))
    inbox, ckpt, out = (os.path.join(work, d) for d in ("inbox", "ckpt", "out"))
    os.makedirs(inbox)
    for upto in (2, 5, len(files)):
        feed(files, inbox, upto)
        sj.start_time_trend(spark, inbox, ckpt, out, max_files=1).awaitTermination()
    got = rounded(sj.read_time_trend(spark, out))
    expect = rounded(hourly_buckets(load_readings(spark, sf_mid)))
    assert got == expect


def test_untouched_weeks_are_not_worked_out_again(spark):
    work = tempfile.mkdtemp(prefix="weeks-")
    inbox, ckpt, out = (os.path.join(work, d) for d in ("inbox", "ckpt", "out"))

    def reading(seq, day, value):
        return (seq, "B", "S", dt.datetime(2024, 1, day, 5, 30), None, value, *[None] * 6)

    for rows in ([reading(1, 2, 10.0), reading(2, 20, 1.0)], [reading(2, 20, 1.0), reading(3, 20, 3.0)]):
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        sj.start_time_trend(spark, inbox, ckpt, out).awaitTermination()
    means = {r["bucket_start"].day: (r["n"], r["mean"]) for r in sj.read_time_trend(spark, out).collect()}
    assert means == {2: (1, 10.0), 20: (2, 2.0)}
    versions = spark.read.parquet(os.path.join(out, "results")).select("part", "version").distinct().groupBy("part").count()
    assert sorted(r["count"] for r in versions.collect()) == [1, 2]


def test_envelope_follows_batches_that_go_on(spark):
    work = tempfile.mkdtemp(prefix="envelope-")
    inbox, ckpt, out = (os.path.join(work, d) for d in ("inbox", "ckpt", "out"))

    def arrive(*readings):
        rows = [(seq, batch, "S", dt.datetime(2024, 1, 1, 0, minute), None, value, *[None] * 6) for seq, batch, minute, value in readings]
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        sj.start_curve_envelope(spark, inbox, ckpt, out).awaitTermination()
        return {r["progress"]: (r["n"], r["min"], r["max"]) for r in sj.read_curve_envelope(spark, out).collect()}

    assert arrive((1, "A", 0, 1.0), (2, "A", 10, 2.0), (3, "B", 5, 9.0)) == {0: (1, 1.0, 1.0), 100: (1, 2.0, 2.0)}
    # A goes on, so its second reading is now half way; a copy counts once; B gets a duration.
    assert arrive((4, "A", 20, 3.0), (2, "A", 10, 2.0), (5, "B", 25, 7.0)) == {0: (2, 1.0, 9.0), 50: (1, 2.0, 2.0), 100: (2, 3.0, 7.0)}


def test_ingest_stream_restarts(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="ingest-")
    lines = read_table(spark, sf_mid, "export_lines")
    files = split_into_files(lines, os.path.join(work, "src"), 4, "file_name")
    dictionary = read_table(spark, sf_mid, "channel_dictionary")
    inbox, ckpt, out = (os.path.join(work, d) for d in ("inbox", "ckpt", "out"))
    os.makedirs(inbox)
    for upto in (1, 4):
        feed(files, inbox, upto)
        sj.start_ingest_exports(spark, inbox, dictionary, ckpt, out, max_files=1).awaitTermination()
    expect = parse_exports(lines, dictionary)
    assert rounded(sj.read_ingested(spark, out)) == rounded(expect.readings)
    assert rounded(sj.read_quarantine(spark, out)) == rounded(expect.rejected)


DICTIONARY = [
    ("Batch name", "batch", "key"), ("Step", "step", "key"), ("Time", "ts", "time"),
    ("Niveau de la cuve", "level", "channel"), ("Température fond de cuve", "temp_bottom", "channel"),
    ("IMPURETE_A", "impurity_a", "outcome"), ("IMPURITY_BATCH", None, "ignored"),
]


def test_export_parsing_edges(spark):
    lines = [
        ("f1", 1, "\ufeffBatch name,Step,Time,Température fond de cuve,IMPURITY_BATCH,Niveau de la cuve\r"),
        ("f1", 2, "B1,Synthèse,2024-01-03 13:38:36,NA,x,4.5\r"),
        ("f1", 3, 'B1,Synthèse,2024-01-03T13:39:36.000,"72,5",x,nan'),
        ("f1", 4, "B1,Synthèse,not a time,,x,NaN"),
        ("f1", 5, "B1,Dissolution"),
        ("f1", 6, ";;;;"),
        ("f1", 7, ""),
        ("f1", 8, ",Synthèse,2024-01-03 13:40:36,1.0,x,1.0"),
        ("f1", 2, "B1,Synthèse,2024-01-03 13:38:36,NA,x,4.5\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    dic = spark.createDataFrame(DICTIONARY, "header string, channel string, role string")
    parsed = parse_exports(df, dic)
    rows = {r["line_no"]: r for r in parsed.readings.collect()}
    assert sorted(rows) == [2, 3, 4, 5]
    assert rows[2]["temp_bottom"] is None and rows[2]["level"] == 4.5
    assert rows[2]["ts"] == dt.datetime(2024, 1, 3, 13, 38, 36)
    assert rows[3]["temp_bottom"] is None and rows[3]["level"] is None
    assert rows[3]["ts"] == dt.datetime(2024, 1, 3, 13, 39, 36)
    assert rows[4]["ts"] is None and rows[4]["temp_bottom"] is None
    assert rows[5]["step"] == "Dissolution" and rows[5]["ts"] is None and rows[5]["level"] is None
    assert rows[2]["temp_top"] is None and rows[2]["impurity_a"] is None
    assert sorted(r["line_no"] for r in parsed.rejected.collect()) == [6, 7, 8]


@pytest.mark.parametrize("name", ["stream_time_trend", "stream_segment_catalog", "stream_ingest_exports"])
def test_registered_stream_jobs_run(spark, sf_small, name):
    df = getattr(sj, name)(spark, sf_small)
    assert df.count() > 0


def test_export_files_read_back_as_lines(spark, sf_mid):
    from lotscope.sources.exports import read_export_files
    table = read_table(spark, sf_mid, "export_lines").dropDuplicates(["file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="exports-")
    files = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    want = sorted((r.file_name, r.line_no, r.line.removeprefix("\ufeff") if r.line_no == 1 else r.line) for r in table.collect())
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for most in (whole, "3000b"):  # each file in one task, then spread over many
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            assert sorted(map(tuple, read_export_files(spark, folder).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)


def test_quotes_inside_quoted_fields(spark):
    lines = [("f", 1, "Batch name,Step,Niveau de la cuve"), ("f", 2, '"a ""b"", c",S,1.5'), ("f", 3, '"""",S,2'), ("f", 4, 'B"1,"S,x",3')]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = parse_exports(df, spark.createDataFrame(DICTIONARY, "header string, channel string, role string"))
    assert sorted((r["batch"], r["step"], r["level"]) for r in parsed.readings.collect()) == [('"', "S", 2.0), ('B"1', "S,x", 3.0), ('a "b", c', "S", 1.5)]
