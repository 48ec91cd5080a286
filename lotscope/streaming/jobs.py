"""Incremental jobs with Structured Streaming.

Each job reads its table as a stream of Parquet files and keeps its output
current across micro-batches, stops and restarts.  A micro-batch appends its
rows to a store split into parts (weeks, ranges of segment ids, groups of
files), then works out the touched parts again from the store, whose other
parts aren't read.  The new rows of a part are appended under a later version,
and readers take each part's latest one: nothing is overwritten or removed, so
older versions are left to the retention of the output folder.

Replayed or repeated input only adds copies to a store, and every
recomputation removes copies first.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotscope.functions.columns import clean_double
from lotscope.operators.curves import hourly_buckets, progress_values
from lotscope.operators.quantiles import QUARTILES
from lotscope.operators.segments import segment_catalog
from lotscope.schema import BATCH, READINGS_SCHEMA, SEQ, TS
from lotscope.session import scratch_path
from lotscope.sources.exports import PARSED_COLUMNS, parse_exports
from lotscope.sources.readings import read_table, table_path
from lotscope.streaming.store import SEGMENT_LOG_SCHEMA, SEGMENT_RANGE, latest, next_version, start, stream_of

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Parts that export files and batches are spread over by the hash of their name.
FILE_PARTS = 1024
BATCH_PARTS = 1024
# Size of a quantile sketch; its rank error is well under one percent.
SKETCH_SIZE = 1000


def _keep_current(rows: DataFrame, part: F.Column, recompute: Callable[[DataFrame], DataFrame],
                  checkpoint: str, output: str, available_now: bool) -> StreamingQuery:
    """Append streamed rows to ``output/store`` and the touched parts' new
    results to ``output/results``.  ``recompute`` turns the stored rows of
    some parts into their results and keeps column ``part``."""
    store, results = os.path.join(output, "store"), os.path.join(output, "results")

    def write(batch: DataFrame, _batch_id: int) -> None:
        tagged = batch.withColumn("part", part.cast("long"))
        # Literal part numbers prune the store's folders; a micro-batch touches few.
        touched = [r["part"] for r in tagged.select("part").distinct().collect()]
        if touched:
            # Rebalancing gives a small part one file and splits a large one.
            tagged.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(store)
            known = batch.sparkSession.read.schema(tagged.schema).parquet(store).where(F.col("part").isin(touched))
            version = next_version(batch.sparkSession, results)
            (recompute(known).withColumn("version", F.lit(version))
             .hint("rebalance", "part").write.mode("append").partitionBy("part", "version").parquet(results))

    return start(rows, write, checkpoint, available_now)


def _current(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every part's results."""
    return latest(spark, os.path.join(output, "results"))


# --- hourly trend -------------------------------------------------------------------

def start_time_trend(spark: SparkSession, source: str, checkpoint: str, output: str,
                     channel: str = "temp_bottom", max_files: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the hourly-mean job over readings files arriving in ``source``.
    Copies of a reading share its time, so each week stands alone."""
    rows = stream_of(spark, source, READINGS_SCHEMA, max_files).select(SEQ, TS, clean_double(channel).alias(channel))
    usable = rows.filter(F.col(TS).isNotNull() & F.col(channel).isNotNull())

    def buckets(known: DataFrame) -> DataFrame:
        hourly = hourly_buckets(known.dropDuplicates([SEQ]), channel)
        return hourly.withColumn("part", _week(F.col("bucket_start")))

    return _keep_current(usable, _week(F.col(TS)), buckets, checkpoint, output, available_now)


def _week(ts: F.Column) -> F.Column:
    """Number of the week since 1970, which holds whole hours and days."""
    return F.floor(F.unix_date(ts.cast("date")) / F.lit(7)).cast("long")


def read_time_trend(spark: SparkSession, output: str) -> DataFrame:
    return _current(spark, output).select("bucket_start", "n", "mean")


# --- segment catalog ----------------------------------------------------------------

def start_segment_catalog(spark: SparkSession, source: str, checkpoint: str, output: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the catalog job over segment event files arriving in ``source``.
    Every known segment id keeps a row that says whether it is ``live``."""
    events = stream_of(spark, source, SEGMENT_LOG_SCHEMA, max_files)

    def catalog(known: DataFrame) -> DataFrame:
        live = segment_catalog(known).withColumn("live", F.lit(True))
        return (known.select("part", "selection_id").distinct().join(live, "selection_id", "left")
                .select("part", "selection_id", BATCH, "start_pos", "end_pos", "added_at",
                        F.coalesce("live", F.lit(False)).alias("live")))

    part = F.floor(F.col("selection_id") / F.lit(SEGMENT_RANGE))
    return _keep_current(events, part, catalog, checkpoint, output, available_now)


def read_segment_catalog(spark: SparkSession, output: str) -> DataFrame:
    return _current(spark, output).filter("live").select("selection_id", BATCH, "start_pos", "end_pos", "added_at")


# --- curve envelope -----------------------------------------------------------------

def start_curve_envelope(spark: SparkSession, source: str, checkpoint: str, output: str,
                         channel: str = "temp_bottom", max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the envelope job over readings files arriving in ``source``.

    A reading's percent can change while its batch goes on, so the batches of
    a touched part are placed again; the other parts keep their sketches."""
    rows = stream_of(spark, source, READINGS_SCHEMA, max_files).select(SEQ, BATCH, TS, clean_double(channel).alias(channel))
    part = F.pmod(F.xxhash64(BATCH), F.lit(BATCH_PARTS))

    def sketches(known: DataFrame) -> DataFrame:
        placed = progress_values(known.dropDuplicates([SEQ]), channel)
        return placed.groupBy(part.alias("part"), "progress").agg(
            F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))

    usable = rows.filter(F.col(BATCH).isNotNull() & F.col(TS).isNotNull())
    return _keep_current(usable, part, sketches, checkpoint, output, available_now)


def read_curve_envelope(spark: SparkSession, output: str) -> DataFrame:
    """Count, extremes and approximate quartiles for each percent of duration, over all batches."""
    merged = _current(spark, output).groupBy("progress").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("progress", "n", "min", "max", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()])


# --- export ingest ------------------------------------------------------------------

def _file_part() -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS))


def start_ingest_exports(spark: SparkSession, source: str, dictionary: DataFrame, checkpoint: str,
                         output: str, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest job over export-line files arriving in ``source``.
    Every data line keeps a row, parsed or ``rejected``."""
    lines = stream_of(spark, source, EXPORT_LINES_SCHEMA, max_files)
    dictionary = dictionary.select("header", "channel", "role").cache()

    def status(known: DataFrame) -> DataFrame:
        parsed = parse_exports(known.drop("part"), dictionary)
        ok = parsed.readings.withColumn("rejected", F.lit(False))
        bad = parsed.rejected.select("file_name", "line_no", "line", F.lit(True).alias("rejected"))
        return ok.unionByName(bad, allowMissingColumns=True).withColumn("part", _file_part())

    return _keep_current(lines, _file_part(), status, checkpoint, output, available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return _current(spark, output).filter("not rejected").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return _current(spark, output).filter("rejected").select("file_name", "line_no", "line")


# --- jobs over a data folder ---------------------------------------------------------

def stream_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly trend as a stream over the readings of ``root`` to the
    end of the available input and return the bucket table."""
    ckpt, out = scratch_path(spark, "trend-ckpt"), scratch_path(spark, "trend-out")
    start_time_trend(spark, table_path(root, "readings"), ckpt, out).awaitTermination()
    return read_time_trend(spark, out)


def stream_curve_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Run the envelope stream over the readings of ``root`` and return the
    envelope of all batches."""
    ckpt, out = scratch_path(spark, "envelope-ckpt"), scratch_path(spark, "envelope-out")
    start_curve_envelope(spark, table_path(root, "readings"), ckpt, out).awaitTermination()
    return read_curve_envelope(spark, out)


def stream_segment_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalog stream over the segment log of ``root`` and return the
    live catalog."""
    ckpt, out = scratch_path(spark, "catalog-ckpt"), scratch_path(spark, "catalog-out")
    start_segment_catalog(spark, table_path(root, "segment_log"), ckpt, out).awaitTermination()
    return read_segment_catalog(spark, out)


def stream_ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over the export lines of ``root`` and return the
    parsed readings."""
    ckpt, out = scratch_path(spark, "ingest-ckpt"), scratch_path(spark, "ingest-out")
    dictionary = read_table(spark, root, "channel_dictionary")
    start_ingest_exports(spark, table_path(root, "export_lines"), dictionary, ckpt, out).awaitTermination()
    return read_ingested(spark, out)
