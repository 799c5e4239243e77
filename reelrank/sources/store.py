"""Table storage on shared file systems: markers, reuse and versioned publishing.

Everything goes through Spark's own readers and writers, so the same code works
on HDFS, object stores or a local folder.  A table is only visible once its
marker (or commit record) is written.  Nothing is overwritten or removed:
versions, markers and commit records are new folders, and the newest record
wins.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _params_text(params: dict) -> str:
    return json.dumps(params, sort_keys=True, default=str)


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one small JSON record as a single text file folder at a new ``path``."""
    (spark.createDataFrame([(json.dumps(record, sort_keys=True, default=str),)], "value string")
     .coalesce(1).write.mode("errorifexists").text(path))


def newest_json_record(spark: SparkSession, path: str) -> dict | None:
    """The record in the folder under ``path`` whose name sorts last, or None."""
    try:
        records = spark.read.option("recursiveFileLookup", "true").text(path)
    except AnalysisException:  # nothing was written there yet
        return None
    newest = records.filter("value <> ''").agg(F.max_by("value", "_metadata.file_path")).first()[0]
    return json.loads(newest) if newest else None


def write_marker(spark: SparkSession, path: str, record: dict) -> None:
    """Add a completion marker under ``path``; the newest marker is the one that counts."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_json_record(spark, f"{path}/_markers/{stamp}", record)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The newest completion marker under ``path``, or None."""
    return newest_json_record(spark, f"{path}/_markers")


def fingerprint(df: DataFrame) -> str:
    """Row count and sum of row hashes: changes whenever rows are added, removed or altered, in any order."""
    return "-".join(map(str, df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new ``path`` (never over existing data) and return the table read back."""
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def materialize_once(spark: SparkSession, path: str, params: dict, build: Callable[[], DataFrame],
                     refresh: bool = False, extra: Callable[[str], None] | None = None) -> DataFrame:
    """Load the table saved under ``path`` for these parameters, or build and save it.

    The saved data lives in a version folder named in a completion marker; the
    marker is written last, so an interrupted build is never reused.  A marker
    with other parameters, or ``refresh=True``, triggers a rebuild into a new
    version folder.  ``extra(version_path)`` may save companion artefacts (a
    fitted model) before the marker is written.
    """
    marker = read_marker(spark, path)
    if marker and not refresh and marker.get("params") == _params_text(params):
        return spark.read.parquet(marker["data"])
    version = f"{path}/v-{uuid.uuid4().hex[:12]}"
    build().write.mode("errorifexists").parquet(f"{version}/data")
    if extra is not None:
        extra(version)
    write_marker(spark, path, {"params": _params_text(params), "data": f"{version}/data", "version": version})
    return spark.read.parquet(f"{version}/data")


# ---- versioned tables -------------------------------------------------------

def latest_commit(spark: SparkSession, table: str) -> dict | None:
    """The commit record of a table's highest version."""
    return newest_json_record(spark, f"{table}/_commits")


def publish_version(df: DataFrame, table: str, version: int, meta: dict | None = None,
                    partition_by: list[str] | None = None) -> dict:
    """Write ``df`` as version ``version`` of ``table`` and then commit it.

    Readers resolve the latest commit record, so they see either the old or the
    new version in full, never a half-written one.  Returns the commit record.
    """
    spark = df.sparkSession
    data = f"{table}/v{version:012d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    record = {"version": version, "data": data, **(meta or {})}
    write_json_record(spark, f"{table}/_commits/{version:012d}-{uuid.uuid4().hex[:8]}", record)
    return record


def read_version(spark: SparkSession, table: str, record: dict | None = None) -> DataFrame | None:
    record = record or latest_commit(spark, table)
    if record is None:
        return None
    return spark.read.parquet(record["data"])

