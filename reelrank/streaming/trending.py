"""Weekly trending items maintained by Structured Streaming.

The watermark trails the latest change time by the allowed lateness (three
days), so a row up to three days late still counts.  Rates are deduplicated per
(week, item, user) and counted per (week, item); both are stateful operators
whose state is dropped once the watermark passes the week.  In append mode a
week is emitted once, when it closes, and each emitted week is ranked in a
``foreachBatch`` and written to a new folder named in a per-batch marker; a
batch replayed after a restart finds its marker and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.columns import utc_day
from reelrank.operators import changes as ch
from reelrank.operators.ranking import top_k_per_key
from reelrank.sources.store import newest_json_record, write_json_record

LATENESS = "3 days"
# Weeks start on Monday; epoch day 0 (1970-01-01) is a Thursday, 4 days before Monday 1970-01-05.
WEEK, WEEK_OFFSET = "7 days", "4 days"


def weekly_user_counts(changes: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (week, item_id, users) rows, emitted when a week closes."""
    timed = changes.withWatermark("ts", lateness)
    accepted = ch.accepted_rating_changes(ch.rating_change_checks(timed, distinct=False))
    rates = accepted.filter(F.col("op") == "rate").select(
        F.window("ts", WEEK, WEEK, WEEK_OFFSET).alias("w"), "item_id", "user_id")
    distinct = rates.dropDuplicates(["w", "item_id", "user_id"])
    return distinct.groupBy("w", "item_id").agg(F.count(F.lit(1)).alias("users"))


def rank_closed_weeks(counts: DataFrame, k: int = 20) -> DataFrame:
    weekly = counts.select(utc_day("w.start").alias("week"), "item_id", "users")
    return top_k_per_key(weekly, "week", [F.col("users").desc(), F.col("item_id").asc()], k).select(
        "week", "item_id", "users", "rank")


def start_trending(changes: DataFrame, output: str, checkpoint: str, k: int = 20, **trigger) -> StreamingQuery:
    """Run the weekly trending stream, adding each closed week's top ``k`` under ``output``."""
    spark = changes.sparkSession
    # batches come in the order of their ids
    done = (newest_json_record(spark, f"{output}/_done") or {"batch_id": -1})["batch_id"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done:
            return
        attempt = f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rank_closed_weeks(batch, k).write.mode("errorifexists").parquet(f"{output}/data/{attempt}")
        write_json_record(spark, f"{output}/_done/{attempt}", {"batch_id": batch_id})

    counts = weekly_user_counts(changes)
    writer = counts.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_trending(spark: SparkSession, output: str) -> DataFrame:
    """All weeks emitted so far under ``output``: (week, item_id, users, rank)."""
    attempt = F.regexp_extract("_metadata.file_path", r"(batch=[^/]+)/[^/]+$", 1).alias("attempt")
    files = spark.read.option("recursiveFileLookup", "true")
    try:
        finished = files.text(f"{output}/_done").select(attempt).distinct()
    except AnalysisException:  # no batch is finished yet
        return spark.createDataFrame([], "week date, item_id long, users long, rank int")
    weeks = files.schema("week date, item_id long, users long, rank int").parquet(f"{output}/data")
    return weeks.select("*", attempt).join(finished, "attempt", "left_semi").drop("attempt")
