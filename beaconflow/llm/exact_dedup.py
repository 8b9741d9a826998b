"""Exact duplicates by content-defined chunk recipes, in built-in functions only.

Each text, without its white space, is cut into chunks where its own content says
so.  A document then is a short list of chunk identifiers, its recipe.  Documents
are equal when their lists are, so only lists are shuffled and a long text never
leaves the task that read it.

An identifier is a 64-bit hash of the chunk.  All distinct chunks are compared by
SHA-256, so that an identifier stands for one chunk: chunks that share a hash are
numbered, and the numbers belong to the recipe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconflow.llm.staging import read_table, skew_join, staged

SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends at the first punctuation mark after 200 characters, and after 4,000 without one.
CHUNK = r"(?s).{200,4000}?[.,;:!?]|.{1,4000}"


def exact_groups(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which row of each group of equal texts stays, for every row of ``docs(doc_id, text)``.

    Texts are equal when they are the same without ASCII white space; a null text
    counts as empty.  The row with the most characters stays, then the one with the
    smallest doc_id, a null doc_id last.  Repeated rows are copies like any other, so
    one of them stays.  An empty table gives an empty result, and other columns are
    ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    original = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.length(original).alias("n_chars"), F.regexp_replace(original, SPACE, "").alias("plain"))
    chunk = F.transform(
        F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(identifier(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")),
    )
    read = staged(texts.select("doc_id", "n_chars", F.sha2("plain", 256).alias("text_sha256"), chunk.alias("chunks"), F.monotonically_increasing_id().alias("row")), "recipes")

    recipes = _with_twins(read).withColumn("code", F.xxhash64("ids", "twins"))
    first = F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("code", "ids", "twins").agg(F.count("*").alias("members"), first).where("members > 1")
    found = skew_join(recipes, groups, "code", "row", "left", also=("ids", "twins"))
    alone = F.col("members").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def _with_twins(read: DataFrame) -> DataFrame:
    """Recipes as ``ids``, and in ``twins`` the place and number of every chunk whose identifier is shared."""
    chunks = read.select(F.inline("chunks")).distinct()
    shared = chunks.groupBy("id").count().where("count > 1").select("id")
    numbered = staged(chunks.join(shared, "id").withColumn("twin", F.row_number().over(Window.partitionBy("id").orderBy("digest"))), "twins")
    recipes = read.select("doc_id", "n_chars", "text_sha256", "row", F.col("chunks.id").alias("ids"))
    none = F.array().cast("array<struct<at:int,twin:int>>")
    if numbered.isEmpty():
        return recipes.withColumn("twins", none)
    placed = read.select("row", F.posexplode("chunks").alias("at", "c")).select("row", "at", "c.*").join(numbered, ["id", "digest"])
    twins = placed.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "twin"))).alias("twins"))
    return recipes.join(twins, "row", "left").withColumn("twins", F.coalesce("twins", none))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stands for it."""
    return exact_groups(read_table(spark, sf_dir, "documents"))
