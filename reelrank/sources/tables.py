"""Declared schemas of the service's tables and a reader that enforces them.

Reading with a declared schema keeps types stable across exports (no inference
pass over the data) and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _B, _TS, _I = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # catalog dump, text as exported
    "film_catalog": _schema(
        ("id", _L), ("title", _S), ("original_title", _S), ("genres", _S), ("vote_average", _S),
        ("vote_count", _L), ("adult", _S), ("original_language", _S), ("overview", _S),
        ("poster_path", _S), ("backdrop_path", _S), ("release_date", _S), ("popularity", _D),
    ),
    # imported ratings export
    "rating_import": _schema(("user_id", _L), ("movie_id", _L), ("tmdb_id", _L), ("rating", _D), ("epoch_s", _L)),
    # live ratings table
    "rating_rows": _schema(
        ("row_id", _L), ("user_id", _L), ("item_id", _L), ("rating", _D), ("created_at", _TS), ("updated_at", _TS),
    ),
    # rating change log of the web API
    "rating_log": _schema(("seq", _L), ("ts", _TS), ("user_id", _L), ("item_id", _S), ("op", _S), ("rating", _D)),
    # search change log of the web API
    "search_log": _schema(
        ("seq", _L), ("ts", _TS), ("user_key", _S), ("op", _S), ("search_type", _S), ("query", _S),
        ("hit_ids", T.ArrayType(_L)), ("target_id", _L),
    ),
    "accounts": _schema(
        ("user_key", _S), ("username", _S), ("email", _S), ("image", _S), ("is_verified", _B), ("created_at", _TS),
    ),
    "logins": _schema(("attempt_id", _L), ("ts", _TS), ("email", _S), ("ok", _B)),
    "people": _schema(("person_id", _L), ("name", _S), ("profile_path", _S), ("known_for", _S), ("popularity", _D)),
    "trailers": _schema(
        ("item_id", _L), ("position", _I), ("video_key", _S), ("site", _S), ("kind", _S), ("published_at", _TS),
    ),
    "item_factors": _schema(("id", _L), ("features", T.ArrayType(T.FloatType()))),
    "user_factors": _schema(("id", _L), ("features", T.ArrayType(T.FloatType()))),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

