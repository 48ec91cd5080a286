"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def hashed_sample(ids: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` rows with the smallest hashes of ``key``.

    The choice doesn't depend on partitioning.  Pass narrow rows: each task
    keeps ``rows`` of them in memory.
    """
    return ids.orderBy(F.xxhash64(key), key).limit(rows)


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``most_bytes``; a longer text stands alone."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
