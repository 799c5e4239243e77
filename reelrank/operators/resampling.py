"""Ranges of a model's error that tell a real difference from chance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import ship_package

RESAMPLES = 2000
# P(X <= 0), P(X <= 1), ... of a Poisson variable with mean 1: how often a resample draws one user
_DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def draws(user_ids: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample draws each user, from a hash of both: reruns and other partitions draw alike."""
    x = user_ids.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, resamples + 1, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN_AT_MOST, (x >> np.uint64(11)) / 2.0**53, side="right").astype(np.float64)


def _sums(resamples: int, chunk_rows: int = 1024):
    def sums(batches):
        total = np.zeros((resamples, 3))
        for pdf in batches:
            for start in range(0, len(pdf), chunk_rows):
                part = pdf.iloc[start:start + chunk_rows]
                total += draws(part["user_id"].to_numpy(), resamples).T @ part[["n", "stored", "new"]].to_numpy(np.float64)
        yield pd.DataFrame({"resample": np.arange(resamples), "n": total[:, 0], "stored": total[:, 1], "new": total[:, 2]})

    return sums


def compare_errors(errors: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Root mean squared errors of two models and their difference, each with its 95% range.

    ``errors`` is (user_id, stored, new) with both models' miss per rating.  A resample draws users with all their
    ratings, each user a Poisson-distributed number of times, so all resamples are summed in one pass.  Returns
    measure, ratings, users, error, low, high, replace; ``replace`` says whether the new model is surely better.
    """
    ship_package(errors.sparkSession)
    per_user = errors.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("stored") * F.col("stored")).alias("stored"),
                                             F.sum(F.col("new") * F.col("new")).alias("new"))

    def measures() -> list:
        stored, new = (F.sqrt(F.try_divide(c, "n")) for c in ("stored", "new"))
        return [stored.alias("e_stored"), new.alias("e_new"), (new - stored).alias("e_difference")]

    whole = per_user.agg(F.coalesce(F.sum("n"), F.lit(0.0)).alias("n"), F.count(F.lit(1)).alias("users"), F.sum("stored").alias("stored"), F.sum("new").alias("new"))
    whole = whole.select(F.col("n").cast("bigint").alias("ratings"), "users", *measures())
    drawn = (per_user.mapInPandas(_sums(resamples), "resample int, n double, stored double, new double")
             .groupBy("resample").agg(*[F.sum(c).alias(c) for c in ("n", "stored", "new")]).filter("n > 0").select(*measures()))
    names = ("stored", "new", "difference")
    ranges = drawn.agg(*[F.percentile(f"e_{name}", F.array(F.lit(0.025), F.lit(0.975))).alias(f"r_{name}") for name in names])
    rows = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"e_{name}").alias("error"), F.get(f"r_{name}", F.lit(0)).alias("low"),
                              F.get(f"r_{name}", F.lit(1)).alias("high")) for name in names])
    better = F.coalesce(F.get("r_difference", F.lit(1)) < 0, F.lit(False))
    # both sides are single rows
    return whole.crossJoin(ranges).select("ratings", "users", better.alias("replace"), F.explode(rows).alias("m")).select(
        "m.measure", "ratings", "users", "m.error", "m.low", "m.high", "replace")
