"""Raw beacon logs: one directory of text lines per collection day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.functions.calendar import parse_day_argument


class MissingInputError(FileNotFoundError):
    """The requested log directory does not exist or holds no lines."""


def day_directory(prefix: str, day: str | _dt.date) -> str:
    """``<prefix>yyyy/MM/dd``, the folder a collector writes one day into."""
    d = parse_day_argument(day)
    return f"{prefix.rstrip('/')}/{d:%Y/%m/%d}"


def read_log_directory(spark: SparkSession, prefix: str, day: str | _dt.date) -> DataFrame:
    """Read one day's raw text lines from ``<prefix>yyyy/MM/dd``.

    Returns ``log_day date, value string``, every line unchanged.  Raises
    ``MissingInputError`` when the folder is missing.
    """
    d = parse_day_argument(day)
    path = day_directory(prefix, d)
    try:
        lines = spark.read.text(path)
    except Exception as exc:  # Spark raises an AnalysisException subclass
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"no log directory {path}") from exc
        raise
    return lines.select(F.lit(d).alias("log_day"), F.col("value"))


def read_raw_logs(lines: DataFrame, day: str | _dt.date) -> DataFrame:
    """One day's lines from a table of ``(log_day, value)`` rows.

    The date argument is checked first; a day without any line raises
    ``MissingInputError`` instead of returning nothing, so a nightly run
    never mistakes a missing directory for a quiet day.  The check reads
    at most one row (a partition-pruned ``limit 1``).
    """
    d = parse_day_argument(day)
    rows = lines.where(F.col("log_day") == F.lit(d)).select("log_day", "value")
    if not rows.limit(1).collect():
        raise MissingInputError(f"no beacon lines collected on {d}")
    return rows
