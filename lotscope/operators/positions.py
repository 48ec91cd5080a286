"""Row positions without one task per group.

``row_number()`` over ``Window.partitionBy(batch)`` sends every row of a
batch to one task, and one batch may hold a large share of all readings.
Positions are therefore computed in blocks:

1. cut each group into blocks and number the rows inside each block;
2. per (block, group) take the first number and the row count — a table of
   at most ``blocks + groups`` rows;
3. a running sum over the blocks of each group gives the rows of that group
   in earlier blocks;
4. position = rows before + (number - first number of the block).

Two ways to make the blocks:

* :func:`rank_by_key` for an order given by a unique non-negative integer
  key (file order by ``seq``, order by an earlier position): blocks are fixed
  chunks of ``2**20`` key values, so a block holds at most that many rows,
  and ``row_number()`` runs per (group, chunk).  This is deterministic and
  stays a lazy plan.
* :func:`rank_within` for any total order (time order, value order): a
  range-partitioned sort; blocks are the sorted partitions, where a large
  group spans many partitions, and rows are numbered by their monotonically
  increasing id.  Range bounds come from a sample, so the numbered rows are
  written once as a table in the session's shared checkpoint folder: every
  later use reads the same numbering, also after a lost executor.

The block table is joined on (block, group), which spreads a large group over
its many blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotscope.session import materialize

# Key values per block in rank_by_key: 2 ** CHUNK_BITS.
CHUNK_BITS = 20
_BLOCK = "__block"
_ROW = "__row"
_FIRST = "__first"
_SIZE = "__size"
_BEFORE = "__before"
_TOTAL = "__total"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _number_blocks(tagged: DataFrame, columns: Sequence[str], by: list[str], name: str,
                   count_name: str | None) -> DataFrame:
    """Positions from rows tagged with ``_BLOCK`` and an increasing ``_ROW``
    within each block (see the module docstring, steps 2 to 4)."""
    blocks = tagged.groupBy(_BLOCK, *by).agg(
        F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_SIZE))
    running = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_SIZE).over(running), F.lit(0)))
    if count_name:
        blocks = blocks.withColumn(_TOTAL, F.sum(_SIZE).over(Window.partitionBy(*by)))
    # Fresh names on the block side keep the self-join unambiguous.
    renamed = {c: f"__b{i}" for i, c in enumerate([_BLOCK, *by])}
    blocks = blocks.select(*[F.col(c).alias(a) for c, a in renamed.items()],
                           _FIRST, _BEFORE, *([_TOTAL] if count_name else []))
    cond = [F.col(_BLOCK) == F.col(renamed[_BLOCK])]
    cond += [F.col(c).eqNullSafe(F.col(renamed[c])) for c in by]
    joined = tagged.join(blocks, on=cond, how="inner")
    out = [F.col(c) for c in columns]
    out.append((F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST)).alias(name))
    if count_name:
        out.append(F.col(_TOTAL).alias(count_name))
    return joined.select(*out)


def _number_in_chunks(keyed: DataFrame, columns: Sequence[str], by: list[str],
                      order: list[Column], sizes: DataFrame, name: str,
                      count_name: str | None) -> DataFrame:
    """Positions from rows tagged with a deterministic, order-preserving
    ``_BLOCK`` of bounded size: ``row_number()`` per (group, block) plus the
    running sum of earlier block sizes (``sizes`` holds one row per group
    and block with ``_SIZE``)."""
    in_block = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    tagged = keyed.withColumn(_ROW, F.row_number().over(in_block) - 1)
    running = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(_BEFORE, F.coalesce(F.sum(_SIZE).over(running), F.lit(0)))
    if count_name:
        sizes = sizes.withColumn(_TOTAL, F.sum(_SIZE).over(Window.partitionBy(*by)))
    sizes = sizes.drop(_SIZE)
    joined = tagged.join(sizes, on=[*by, _BLOCK], how="inner")
    out = [F.col(c) for c in columns]
    out.append((F.col(_BEFORE) + F.col(_ROW)).alias(name))
    if count_name:
        out.append(F.col(_TOTAL).alias(count_name))
    return joined.select(*out)


def rank_by_key(df: DataFrame, by: Sequence[str], key: str, name: str = "pos",
                count_name: str | None = None, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by``
    group in ascending ``key``, a unique non-negative integer within the
    group.  With ``count_name`` also add the group's row count.  Group keys
    must be non-null.

    The numbering is deterministic, so nothing is written: the rows are
    numbered per (group, chunk) by a window, chunk sizes come from a grouped
    count of the same input, and the join on (group, chunk) reuses the
    window's partitioning.  Callers that use the result more than once
    should materialise it."""
    by = list(by)
    # A block number that cannot be NULL adds no join-inferred filter, so
    # both uses of the input stay identical and share one shuffle.
    block = F.coalesce(F.shiftright(F.col(key).cast("long"), chunk_bits), F.lit(0).cast("long"))
    keyed = df.filter(F.col(key).isNotNull()).withColumn(_BLOCK, block)
    sizes = keyed.groupBy(*by, _BLOCK).agg(F.count(F.lit(1)).alias(_SIZE))
    return _number_in_chunks(keyed, df.columns, by, [F.col(key).asc()], sizes, name, count_name)


def running_counts(df: DataFrame, by: Sequence[str], value: str, rows: str, name: str, count_name: str) -> DataFrame:
    """Add ``name``, the sum of ``rows`` over smaller values of the ``by``
    group, and ``count_name``, the group's whole sum.  ``df`` holds every
    value of a group once; a large group is spread over many blocks."""
    by = list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + [F.col(value).asc()]
    in_order = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(_BLOCK, F.spark_partition_id())
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in in_order.schema] + [T.StructField(_ROW, T.LongType())])
    # Summed up while the sorted rows are written, so they aren't dealt out again.
    tagged = materialize(in_order.mapInArrow(_sum_before(rows), schema), "running-counts")
    sizes = tagged.groupBy(_BLOCK, *by).agg(F.min(_ROW).alias(_FIRST), F.sum(rows).alias(_SIZE))
    group = Window.partitionBy(*by)
    sizes = (sizes.withColumn(_BEFORE, F.sum(_SIZE).over(group.orderBy(_BLOCK)) - F.col(_SIZE))
             .withColumn(_TOTAL, F.sum(_SIZE).over(group)).drop(_SIZE)
             .withColumnsRenamed({c: f"__b_{c}" for c in [_BLOCK, *by]}))
    joined = tagged.join(sizes, [F.col(c).eqNullSafe(F.col(f"__b_{c}")) for c in [_BLOCK, *by]])
    return joined.select(*df.columns, (F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST)).alias(name), F.col(_TOTAL).alias(count_name))


def _sum_before(rows: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``_ROW``, the sum of ``rows`` over the earlier rows of the partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            counts = batch.column(rows).to_numpy()
            sums = total + np.cumsum(counts)
            total = sums[-1] if len(sums) else total
            yield batch.append_column(_ROW, pa.array(sums - counts, pa.int64()))

    return add


def rank_in_blocks(df: DataFrame, by: Sequence[str], block: str, row: str, name: str = "pos") -> DataFrame:
    """Replace ``block`` and ``row`` by ``name``: the 0-based position within
    the ``by`` group of rows that already lie in ordered blocks, ``row``
    increasing by one within each.  ``df`` must be a written table."""
    kept = [c for c in df.columns if c not in (block, row)]
    return _number_blocks(df.withColumnsRenamed({block: _BLOCK, row: _ROW}), kept, list(by), name, None)


def rank_by_time(df: DataFrame, by: Sequence[str], ts: str = "ts", seq: str = "seq",
                 name: str = "pos", count_name: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position within the ``by`` group in time
    order (``ts`` ascending, missing ``ts`` last, then ``seq``, unique)."""
    return rank_within(df, by, [F.col(ts).asc_nulls_last(), F.col(seq).asc()], name=name, count_name=count_name)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                name: str = "pos", count_name: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group
    in ``order``, which must be a total order (end it with a unique column).
    With ``count_name`` also add the group's row count.  ``by`` may be empty
    for a position over the whole table; NULL keys form groups of their own."""
    by = list(by)
    sort_keys = [F.col(c).asc_nulls_first() for c in by] + _as_cols(order)
    tagged = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_BLOCK, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id()),
        "positions")
    return _number_blocks(tagged, df.columns, by, name, count_name)


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank",
                count_name: str | None = None) -> DataFrame:
    """0-based position of each row over the whole table in ``order``."""
    return rank_within(df, [], order, name=name, count_name=count_name)
