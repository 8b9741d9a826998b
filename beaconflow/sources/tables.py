"""A folder of Parquet tables: the event store, dimensions and fact tables.

Fact tables and the event store are partitioned by day (``day`` or
``date_id``), so replacing or merging a day rewrites only that partition:
Spark's dynamic partition overwrite swaps the touched partitions when the
write commits, and leaves every other day alone.

Rows that are derived from the partitions about to be replaced are first
written to a staging folder of the current run and read back.  That cuts
the lineage, so the overwrite never reads files it is deleting, and a
lost executor recomputes from the staged copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconflow.sources.schemas import TABLES

# Values of the partition column that a task may write without a shuffle before.
FILES_PER_TASK = 32


def _literal_path_value(v) -> str:
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


class TableStore:
    """Tables under one root folder, each ``<root>/<name>``.

    ``tables`` maps names to ``(schema, partition column or None)``; the
    store's own tables are used when it is not given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staging_root: str | None = None,
        tables: dict[str, tuple[T.StructType, str | None]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_root = (staging_root or f"{self.root}/_staging").rstrip("/")
        self.tables = dict(TABLES if tables is None else tables)

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return self.tables[name][0]

    def partition_column(self, name: str) -> str | None:
        return self.tables[name][1]

    def register(self, name: str, schema: T.StructType, partition_by: str | None) -> None:
        self.tables[name] = (schema, partition_by)

    # ------------------------------------------------------------- read/write
    def read(self, name: str) -> DataFrame:
        """The table with its declared columns, in declared order."""
        schema = self.schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[f.name for f in schema.fields])

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (a listing, no job)."""
        try:
            self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        except Exception as exc:  # raised by the file listing
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise
        return True

    def create(self, name: str) -> None:
        """Create the table empty if it does not exist yet."""
        if self.exists(name):
            return
        empty = self.spark.createDataFrame([], self.schema(name))
        self._writer(empty, name).mode("append").parquet(self.path(name))

    def import_table(self, name: str, df: DataFrame, ordered: bool = False) -> DataFrame:
        """Load a whole table (an initial import or export) into the store; ``ordered`` as in ``replace_partitions``."""
        df = self._conform(name, df)
        self._writer(df if ordered else self._layout(name, df), name).mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def lies_well(self, name: str, df: DataFrame) -> bool:
        """Whether the tasks that read ``df`` would write few files each, so that it needs no shuffle.

        Meant for stored rows: it reads their partition column.
        """
        col = self.partition_column(name)
        if col is None:
            return True
        files = df.select(F.spark_partition_id().alias("task"), col).distinct().groupBy("task").count()
        return (files.agg(F.max("count")).first()[0] or 0) <= FILES_PER_TASK

    def append(self, name: str, df: DataFrame, ordered: bool = False) -> None:
        """Add rows; existing files are untouched.  ``ordered`` is that of ``replace_partitions``."""
        df = self._conform(name, df)
        self._writer(df if ordered else self._layout(name, df), name).mode("append").parquet(self.path(name))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write rows to this run's staging folder and read them back."""
        path = f"{self.staging_root}/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_partitions(self, name: str, rows: DataFrame, values: Iterable, ordered: bool = False) -> None:
        """Make each requested partition hold exactly ``rows`` of that value.

        Partitions with rows are swapped by one dynamic-overwrite commit;
        requested partitions without rows are cleared by overwriting their
        folder with an empty write.  Other partitions are untouched.
        ``rows`` must not be computed from the partitions it replaces
        unless it was staged first.  Rows that were staged in the table's own
        order (``ordered``) are written as they lie, without another shuffle.
        """
        col = self.partition_column(name)
        if col is None:
            raise ValueError(f"{name} is not partitioned")
        wanted = {v for v in values}
        rows = self._conform(name, rows).where(F.col(col).isin(list(wanted))) if wanted else self._conform(name, rows).limit(0)
        present = {r[0] for r in rows.select(col).distinct().collect()}
        if present:
            (
                self._writer(rows if ordered else self._layout(name, rows), name)
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path(name))
            )
        data_schema = T.StructType([f for f in self.schema(name).fields if f.name != col])
        for v in sorted(wanted - present):
            empty = self.spark.createDataFrame([], data_schema)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{col}={_literal_path_value(v)}")

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert rows, or overwrite the stored rows with the same key.

        Only the partitions the new rows touch are rewritten.  Rows are
        assumed unique on ``keys``; upserting the same rows twice gives the
        same table.  Returns the new rows as staged.
        """
        col = self.partition_column(name)
        rows = self.stage(self._conform(name, rows), f"{name}-upsert")
        touched = [r[0] for r in rows.select(col).distinct().collect()]
        if not touched:
            return rows
        old = self.read(name).where(F.col(col).isin(touched))
        kept = old.join(rows.select(*keys), list(keys), "left_anti")
        merged = self.stage(kept.unionByName(rows), f"{name}-merged")
        self.replace_partitions(name, merged, touched)
        return rows

    # ---------------------------------------------------------------- helpers
    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.schema(name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _layout(self, name: str, df: DataFrame) -> DataFrame:
        """Spread rows over writers by range of (partition, time or leading key).

        Events are ordered by time, so a visitor with many events is written by
        many tasks.
        A big day is split across many tasks and small days share one, so
        file sizes track the data instead of the number of days.
        """
        col = self.partition_column(name)
        if col is None:
            return df
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        names = self.schema(name).fieldNames()
        second = ["access_time"] if "access_time" in names else [c for c in names if c != col][:1]
        order: list[Column] = [F.col(col)] + [F.col(c) for c in second]
        return df.repartitionByRange(n, *order)

    def _writer(self, df: DataFrame, name: str):
        col = self.partition_column(name)
        w = df.write.option("compression", "zstd")
        return w.partitionBy(col) if col else w
