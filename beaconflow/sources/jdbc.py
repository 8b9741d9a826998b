"""Relational database export and import (dashboards read the star schema there).

Writes go through Spark's JDBC writer in batches (``batchsize``); a failed
batch fails the job.  Table contents are replaced by ``overwrite`` with
``truncate`` so the database keeps its own table definition.  The bounce
column of ``stats_location_flow`` is called ``on`` in the database schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.sources.tables import TableStore

DIMENSIONS = ["dimension_date", "dimension_platform", "dimension_location"]
FACTS = ["stats_user", "stats_location_flow"]


def to_database_columns(name: str, df: DataFrame) -> DataFrame:
    """The database's column names: the bounce column of the flow table is ``on``."""
    if name == "stats_location_flow":
        return df.withColumnRenamed("bounce_sessions", "on")
    return df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Replace the database table's contents with ``df`` in batched inserts."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def export_star_schema(store: TableStore, url: str, properties: dict | None = None) -> DataFrame:
    """Copy dimensions, then facts, to the database; returns row counts both sides."""
    spark = store.spark
    rows = []
    for name in DIMENSIONS + FACTS:
        df = store.read(name)
        write_jdbc(to_database_columns(name, df), url, name, properties)
        rows.append((name, df.count(), read_jdbc(spark, url, name, properties).count()))
    out = spark.createDataFrame(rows, "table_name string, source_rows bigint, exported_rows bigint")
    bad = out.where(F.col("source_rows") != F.col("exported_rows")).collect()
    if bad:
        raise RuntimeError(f"export lost rows: {bad}")
    return out
