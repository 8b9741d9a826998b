"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be shipped whole to every executor.  IP
# rule block indexes and dimension tables are far below it; a side above
# it is joined by shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the side is unexpectedly large; beyond the bound the plain
    DataFrame is returned and Spark shuffles both sides (AQE may still
    choose a broadcast from runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row work, if the input is narrow.

    A small file is read as one split, which would parse on a single core.
    When the input has fewer partitions than the default parallelism the
    rows are dealt round-robin; wide inputs (the usual case at scale) are
    returned untouched, with no shuffle.  Streams keep the parallelism of
    their source (topic partitions).
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
