"""Joining a large table to a small one without shuffling the large side.

The small side (a channel selection, a sheet layout, the file list) is
counted first; it is broadcast only when that count and its estimated width
stay under a limit, and otherwise joined with an ordinary shuffled join,
which adaptive execution may still turn into a broadcast at runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small side broadcast without question, in estimated bytes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, row_bytes: int = 128, extra_bytes: Column | None = None,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``.

    The estimate is rows times ``row_bytes`` plus the sum of ``extra_bytes``
    (for variable-width columns such as name arrays).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if extra_bytes is not None:
        aggs.append(F.coalesce(F.sum(extra_bytes), F.lit(0)).alias("extra"))
    row = df.agg(*aggs).first()
    size = row["n"] * row_bytes + (row["extra"] if extra_bytes is not None else 0)
    return F.broadcast(df) if size <= max_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that would leave more than half of the task slots idle.

    A small table stored in few row groups is spread so CPU-heavy steps (parsing,
    unpivoting) use every core.  Larger tables are returned unchanged, since
    moving all their rows costs more than a few idle slots.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() * 2 < slots else df
