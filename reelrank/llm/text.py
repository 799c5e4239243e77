"""Helpers shared by the text operators: words, case folding, reading and staging tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import run_folder

# A word is a run of anything but the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` does exactly that for pure ASCII text and is several times faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in the one column of ``ids``; null matches null."""
    ids = ids.toDF("_wanted_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_wanted_id"]), "left_semi")


def staged(df: DataFrame, job: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Later steps then start from finished files: nothing is computed twice and a lost executor
    costs no more than its running tasks.  Tasks hold a row group at a time, when writing and when
    reading; ``group_rows`` is its highest number of rows, for tables with very large rows.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.options(**{"parquet.block.row.count.limit": group_rows} if group_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, by ``order``; written and read back.

    Rows are sorted in ranges over the whole table and each range only learns how many rows of its groups lie
    before it, so a group of any size is spread over tasks.  Rows that tie in all of ``order`` should be equal.
    A null group is a group like any other.
    """
    key = F.struct(group)  # a null key would match nothing
    at = staged(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn("_at", F.monotonically_increasing_id()), job)
    at = at.withColumns({"_group": key, "_range": F.shiftright("_at", 33)})
    ranges = at.groupBy("_group", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_group", "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (at.join(offsets, ["_group", "_range"]).withColumn("place", F.col("_at") + F.col("_offset"))
            .drop("_group", "_range", "_at", "_offset"))
