"""Report-ready projections of stored events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconflow.functions.calendar import parse_day_argument, utc_day
from beaconflow.functions.text import is_blank
from beaconflow.sources.schemas import ANALYSIS_COLUMNS

LAUNCH = "e_l"
PAGE_VIEW = "e_pv"
PRODUCT_VIEW = "e_bp"
VIEWS = [PAGE_VIEW, PRODUCT_VIEW]
UNKNOWN_PLATFORM = "unknown"


def is_view(event_name: Column | None = None) -> Column:
    c = F.col("event_name") if event_name is None else event_name
    return c.isin(*VIEWS)


def is_launch(event_name: Column | None = None) -> Column:
    c = F.col("event_name") if event_name is None else event_name
    return c == LAUNCH


def read_event_day(store: DataFrame, day: str | _dt.date) -> DataFrame:
    """One UTC day of the store, projected to the eleven analysis fields.

    The filter is on the ``day`` partition column, so only that day's
    folder is listed and read.
    """
    d = parse_day_argument(day)
    return store.where(F.col("day") == F.lit(d)).select(*ANALYSIS_COLUMNS)


def project_events(events: DataFrame) -> DataFrame:
    """Day from the time, platform defaulted to ``unknown``, view and launch flags."""
    return events.select(
        utc_day(F.col("access_time")).alias("day"),
        "uid",
        "sid",
        "access_time",
        "event_name",
        F.coalesce(F.col("platform"), F.lit(UNKNOWN_PLATFORM)).alias("platform"),
        "country",
        "province",
        "city",
        "product_id",
        F.coalesce(is_view(), F.lit(False)).alias("is_view"),
        F.coalesce(is_launch(), F.lit(False)).alias("is_launch"),
    )


_LONG_DIGITS = r"^[0-9]+\z"


def product_number(c: Column) -> Column:
    """Digits-only product id as a long ('0012' is 12); null otherwise."""
    return F.when(~is_blank(c) & c.rlike(_LONG_DIGITS), c.try_cast("bigint"))


def product_views(events: DataFrame) -> DataFrame:
    """Product view events with a usable numeric product id."""
    pid = product_number(F.col("product_id"))
    return (
        events.where(F.col("event_name") == PRODUCT_VIEW)
        .select(
            utc_day(F.col("access_time")).alias("day"),
            "uid",
            "sid",
            "country",
            "province",
            "city",
            pid.alias("product_id"),
        )
        .where(F.col("product_id").isNotNull())
    )
