"""Answer visitors' requests for their data without reading the whole event store.

Events are kept a second time, clustered by visitor.  Each file then covers a short
range of visitors, and each of its row groups has a Bloom filter of their ids, so a
request skips nearly all of them.  New events are appended as clustered files of their own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.sources.schemas import EVENT, EVENT_COLUMNS

ROW_GROUP_BYTES = 16 * 1024 * 1024


def add_to_history(events: DataFrame, path: str, files: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Append events, clustered by visitor and time; a busy visitor is split over files."""
    files = files or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = events.select(*EVENT_COLUMNS).repartitionByRange(files, "uid", "access_time").sortWithinPartitions("uid", "access_time")
    (
        clustered.write.mode("append")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#uid", "true")
        .parquet(path)
    )


def visitor_history(spark: SparkSession, path: str, uids: Iterable[str]) -> DataFrame:
    """All stored events of the visitors, unchanged and with repeats; an id named twice counts once.

    Each id is a condition of its own, because a long list of values would reach the
    files only as a range from the smallest to the largest.
    """
    wanted = [F.col("uid") == u for u in sorted(set(uids))]
    return spark.read.schema(EVENT).parquet(path).where(reduce(or_, wanted, F.lit(False)))
