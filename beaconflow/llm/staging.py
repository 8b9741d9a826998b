"""Written intermediate tables and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconflow.sources.workdir import new_run_dir

# A key is hot when it holds more than one row in HOT_PART.  By arithmetic
# there are fewer than HOT_PART such keys, so their list has a fixed bound.
HOT_PART = 200
SALTS = 64
BATCH_ROWS = 1_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as it is, after limiting the session's Arrow batches to ``BATCH_ROWS`` rows.

    A batch is held several times over, by the JVM and by each Python worker of
    a task.  Spark's default of 10,000 rows suits numbers, not whole texts.  A
    smaller limit that the session already has is kept.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and work that
    several later steps need is done once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_keys(df: DataFrame, key: str) -> list:
    """The keys that hold more than one in ``HOT_PART`` of the rows of ``df``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    total = df.count()
    return [r[0] for r in counts.where(F.col("count") * HOT_PART > total).collect()]


def frequent(counts: DataFrame, key: str, n: str) -> list:
    """The hot keys of a table whose rows per key are already counted."""
    total = counts.agg(F.coalesce(F.sum(n), F.lit(0))).first()[0]
    return [r[0] for r in counts.where(F.col(n) * HOT_PART > total).select(key).collect()]


def skew_join(
    many: DataFrame, one: DataFrame, key: str, spread_by: str, how: str = "inner", also: tuple[str, ...] = (), hot: list | None = None
) -> DataFrame:
    """Join ``many`` rows per key to the single row of ``one``, splitting hot keys.

    Rows of a hot key are dealt over ``SALTS`` sub-keys by the hash of
    ``spread_by``, and the matching row of ``one`` is repeated for each of
    them.  All other keys join as usual.  ``also`` names further columns that
    must be equal, where ``key`` is a hash of them.  ``hot`` gives the hot keys
    where they are known; otherwise ``many`` is read to count them.
    """
    hot = hot_keys(many, key) if hot is None else hot
    if not hot:
        return many.join(one, [key, *also], how)
    is_hot = F.col(key).isin(hot)
    salted = many.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).otherwise(0))
    every = F.sequence(F.lit(0), F.lit(SALTS - 1))
    repeated = one.withColumn("_salt", F.explode(F.when(is_hot, every).otherwise(F.array(F.lit(0)))))
    return salted.join(repeated, [key, *also, "_salt"], how).drop("_salt")
