"""SQL-database tables: parallel reads by key ranges and batched replacing writes.

Reading a whole table through one connection makes one task read everything;
these helpers ask the database for the key bounds (an aggregate it computes
itself) and split the read into ranges that run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest ``column`` value, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, partitions: int, properties: dict,
                     fetch_size: int = 50_000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``column``.

    Every row is read exactly once: the first and last ranges are open-ended,
    and rows with a null key go to the first range.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    bounds = key_bounds(spark, url, table, column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=props)


def write_replacing(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 5_000,
                    max_writers: int = 10) -> None:
    """Replace ``table`` with ``df``: at most ``max_writers`` connections, ``batch_size`` rows per batch.

    Readers that must never see a half-written table should read a view that is
    switched to the new table only after this write returns.
    """
    (df.coalesce(max_writers).write.mode("overwrite")
     .option("batchsize", str(batch_size)).option("truncate", "false")
     .jdbc(url, table, properties=properties))
