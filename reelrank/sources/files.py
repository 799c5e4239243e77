"""Text-file sources: catalog and rating dumps exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header.

    Quotes inside quoted fields are escaped by doubling them (``escape='"'``),
    so titles and overviews with quotes keep their columns.  ``multi_line``
    allows line breaks inside quoted fields but stops a file from being split
    across tasks, so it is opt-in.  Without a schema, types are inferred; pass
    the declared schema in production to skip the inference pass.
    """
    reader = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
              .option("multiLine", str(multi_line).lower()))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header, quotes escaped by doubling (readable by ``csv_scan``)."""
    df.write.mode(mode).option("header", "true").option("escape", '"').option("quote", '"').csv(path)
