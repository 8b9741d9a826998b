"""Pass on each message of the beacon topic once, although some are delivered again.

A message is passed on unless an equal one was passed on within the horizon.
The state holds one time per message text, under the SHA-256 of the text, and
drops it once the horizon has passed, so it grows with the traffic of one
horizon and not with the topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beaconflow.operators.parse import classify_lines

HORIZON_MS = 3_600_000


def first_copies(at: np.ndarray, last: int | None, horizon: int) -> list[int]:
    """Places in the sorted times ``at`` where a copy is passed on; ``last`` is the latest one before."""
    passed = []
    i = 0 if last is None else int(np.searchsorted(at, last + horizon, side="right"))
    while i < len(at):
        passed.append(i)
        i = int(np.searchsorted(at, at[i] + horizon, side="right"))
    return passed


def _pass_on(horizon_ms: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        value, rows = None, []
        for frame in frames:  # the copies of one text: only their times and positions are kept
            value = frame["value"].iloc[0]
            rows.append(frame[["at", "seq"]].to_numpy(np.int64))
        found = np.concatenate(rows)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        passed = found[first_copies(found[:, 0], last, horizon_ms * 1000)]
        if len(passed):
            last = int(passed[-1, 0])
        state.update((last,))
        state.setTimeoutTimestamp(last // 1000 + horizon_ms + 1)
        yield pd.DataFrame({"seq": passed[:, 1], "at": passed[:, 0], "value": value})

    return run


def deduplicated_lines(lines: DataFrame, horizon_ms: int = HORIZON_MS, disorder: str = "10 minutes") -> DataFrame:
    """The accepted messages of a stream of ``(seq, kafka_time, value)``, without redelivered copies.

    A copy is dropped when an equal message was passed on at most ``horizon_ms``
    earlier by ``kafka_time``.  Messages may arrive out of order by less than
    ``disorder``, as they do when a topic has several partitions.
    """
    accepted = classify_lines(lines).where("reason is null").select("seq", "kafka_time", "value")
    keyed = accepted.withWatermark("kafka_time", disorder).select(
        F.sha2("value", 256).alias("text"), "kafka_time", "seq", F.unix_micros("kafka_time").alias("at"), "value"
    )
    passed = keyed.groupBy("text").applyInPandasWithState(
        _pass_on(horizon_ms), "seq long, at long, value string", "last long", "append", GroupStateTimeout.EventTimeTimeout
    )
    return passed.select("seq", F.timestamp_micros("at").alias("kafka_time"), "value")


def start_deduplicated_topic(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, **options):
    """Write the deduplicated messages as Parquet files; a restart continues from the checkpoint."""
    return (
        deduplicated_lines(lines, **options)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
