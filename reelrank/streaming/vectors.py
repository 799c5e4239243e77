"""Keep factor vectors of users whom the stored model does not know current from the rating stream.

Spark's state store holds, per user, the sums behind the ridge solution and, per rated item, the change that counts.
A new change takes out what the old one added and puts in its own, so only users in the batch are solved again
and no rating is read twice.  The starting ratings arrive as changes older than any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from reelrank.operators import changes as ch
from reelrank.operators.factors import factor_rank
from reelrank.operators.ratings import dedup_rating_rows
from reelrank.session import ship_package
from reelrank.streaming.state import BatchTables

VECTOR_SCHEMA = "user_id long, features array<double>, n_used long"
STORED_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
                              T.StructField("n_used", T.LongType()), T.StructField("batch", T.LongType())])
BEFORE_ALL = -(1 << 62)  # seq of the starting ratings
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FoldInProcessor(StatefulProcessor):
    """Per user: V'V and V'r over the ratings that count, updated change by change.

    Each access to the state store is a call to another process.  So the ratings of a user's first batch, which holds
    the starting ratings, are stored together, once.  Later changes have an entry per item and replace those in ``first``.
    """

    def __init__(self, rank: int, reg: float):
        self.rank, self.reg = rank, reg

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "items array<long>, seqs array<long>, ratings array<double>")
        self.counting = handle.getMapState("counting", "item_id long", "seq long, rating double")
        self.sums = handle.getValueState("sums", "vv array<double>, rv array<double>, n long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        k, first = self.rank, None
        known = self.sums.exists()
        if known:
            vv, rv, n = self.sums.get()
            vv, rv = np.array(vv).reshape(k, k), np.array(rv)
        else:
            vv, rv, n = np.zeros((k, k)), np.zeros(k), 0
        latest: dict[int, Row] = {}
        for row in rows:
            if row.item_id not in latest or latest[row.item_id].seq < row.seq:
                latest[row.item_id] = row
        for item, row in latest.items():
            if not known:
                seq, old = None, None
            elif self.counting.containsKey((item,)):
                seq, old = self.counting.getValue((item,))
            else:
                if first is None:
                    items, seqs, ratings = self.first.get() or ([], [], [])
                    first = dict(zip(items, zip(seqs, ratings)))
                seq, old = first.get(item, (None, None))
            if seq is not None and seq >= row.seq:
                continue  # late, or delivered again
            v = np.array(row.features)
            if old is not None:
                vv, rv, n = vv - np.outer(v, v), rv - old * v, n - 1
            if row.rating is not None:
                vv, rv, n = vv + np.outer(v, v), rv + row.rating * v, n + 1
            if known:
                self.counting.updateValue((item,), (row.seq, row.rating))
        if not known:
            self.first.update((list(latest), [row.seq for row in latest.values()], [row.rating for row in latest.values()]))
        if not n:  # no trace of rounding stays behind
            vv, rv = np.zeros((k, k)), np.zeros(k)
        self.sums.update((vv.ravel().tolist(), rv.tolist(), n))
        vector = np.linalg.solve(vv + self.reg * np.eye(k), rv)
        yield Row(user_id=key[0], features=vector.tolist(), n_used=n)

    def close(self) -> None:
        pass


def last_vectors(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per user the vector of the last batch that changed it."""
    last = tables["vectors"].groupBy("user_id").agg(F.max_by(F.struct("features", "n_used", "batch"), "batch").alias("v"))
    return {"vectors": last.select("user_id", "v.*")}


class NewUserVectorStream:
    """Vectors of users without a row in ``user_factors``; use ``start`` with any streaming source of changes.

    The result equals a fold-in over the merged ratings, whatever the batches, their order, repeats and
    restarts.  Users left without a usable rating have no vector.
    """

    def __init__(self, spark: SparkSession, home: str, initial_rows: DataFrame, user_factors: DataFrame,
                 item_factors: DataFrame, reg: float = 0.4, max_folders: int = 32):
        self.spark, self.reg = spark, reg
        self.home, self.initial_rows = home, initial_rows
        self.known = user_factors.select(F.col("id").alias("user_id"))
        self.items = item_factors.select(F.col("id").alias("item_id"), F.col("features").cast("array<double>").alias("features"))
        self.rank = factor_rank(item_factors)
        self.store = BatchTables(spark, f"{home}/vectors", {"vectors": STORED_SCHEMA}, last_vectors, max_folders)

    def initialize(self) -> dict:
        record = self.store.latest()
        if record is not None:
            return record
        snapshot = f"{self.home}/snapshot/{uuid.uuid4().hex[:8]}"
        rows = dedup_rating_rows(self.initial_rows).filter("rating is not null")
        rows.select("user_id", "item_id", "rating").write.parquet(snapshot)
        return self.store.append(-1, {}, snapshot=snapshot)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.initialize()["batch_id"] < batch_id:
            self.store.append(batch_id, {"vectors": batch.withColumn("batch", F.lit(batch_id).cast("long"))})

    def start(self, changes: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Consume ``changes`` (a streaming DataFrame with the rating log columns)."""
        ship_package(self.spark)
        accepted = ch.accepted_rating_changes(ch.rating_change_checks(changes, distinct=False))
        changed = accepted.select("user_id", "item_id", F.when(F.col("op") == "rate", F.col("rating")).alias("rating"), "seq")
        start = self.spark.readStream.schema("user_id long, item_id long, rating double").parquet(self.initialize()["snapshot"])
        every = changed.unionByName(start.withColumn("seq", F.lit(BEFORE_ALL)))
        used = every.join(self.known, "user_id", "left_anti").join(self.items, "item_id")
        vectors = used.groupBy("user_id").transformWithState(FoldInProcessor(self.rank, self.reg), VECTOR_SCHEMA, "Update", "None")
        writer = vectors.writeStream.outputMode("update").foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)  # the only store with several states per key
        try:
            return writer.trigger(**(trigger or {"availableNow": True})).start()
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def vectors(self) -> DataFrame:
        """(user_id, features, n_used) after all batches so far."""
        self.initialize()
        return last_vectors({"vectors": self.store.read("vectors")})["vectors"].filter("n_used > 0").drop("batch")
