"""Reading the tables of one data folder.

Export chunks were sometimes sent twice, so the raw readings table holds
copies of rows: rows sharing ``seq`` are equal in every column.  Every
analysis starts from :func:`load_readings`, which keeps one row per ``seq``
and turns NaN into NULL, over the columns the analysis reads.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.functions.columns import clean_double
from lotscope.schema import DOUBLE_COLUMNS, READING_COLUMNS, SEQ

# Readings that one task compares when copies are removed.
TASK_ROWS = 1 << 19


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def curate(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``seq`` with NaN turned into NULL; everything else as
    stored (blanks, case and Unicode form of batch and step included).

    ``columns`` (``seq`` is always kept) limits the table to what a job
    reads.  Copies are equal in every column, so removing them is a
    ``distinct`` over the kept columns: a hash aggregate whose grouping keys
    are all the columns, which lets Catalyst push any filter on the result
    down into the Parquet scan, and lets every use of the same curated
    columns within a plan share one shuffle.  Rows are brought together by
    ``seq`` first: copies are rare, so looking for them in each scanned file
    would only fill memory with nearly all of its rows.  The number of
    partitions is given, since adaptive execution would join them by their
    compressed size, which says little about the memory that rows take; it
    grows with the table, so that a task never gets many more than
    ``TASK_ROWS`` rows.
    """
    wanted = [c for c in READING_COLUMNS if c in raw.columns and (columns is None or c in columns or c == SEQ)]
    cols = [clean_double(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in wanted]
    parts = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // TASK_ROWS))
    return raw.select(*cols).repartition(parts, SEQ).distinct()


def load_readings(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The curated readings of data folder ``root``, limited to ``columns``
    (all columns by default)."""
    return curate(read_table(spark, root, "readings"), columns)


def write_curated(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the curated readings table as Parquet.

    Rows are clustered by batch and file order so that a batch's rows sit
    together and Parquet min/max statistics prune by batch and ``seq``.
    """
    (readings.repartitionByRange(F.col("batch"), F.col(SEQ))
     .sortWithinPartitions("batch", SEQ)
     .write.mode(mode).parquet(path))
