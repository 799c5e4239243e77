"""Column functions: text clean-up, parsing, ids and display columns.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language codes that keep their own feature slot; every other value, null
# included, falls into the "else" bucket.
KEPT_LANGUAGES = ("en", "cn", "ja", "kr")

# Image host prefixes used by the client for posters and backdrops.
POSTER_BASE = "https://images.invalid/w500"
ORIGINAL_BASE = "https://images.invalid/original"
VIDEO_BASE = "https://www.youtube.com/watch?v="

# A decimal number, without the type suffixes and hexadecimal forms that a cast would also read.
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Rating scale of users (stars) and of the catalog (votes).
STAR_MIN, STAR_MAX = 0.0, 5.0
VOTE_MIN, VOTE_MAX = 0.0, 10.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column, kind: str = "double") -> Column:
    """Text read as a decimal number after trimming spaces; null if unparsable, NaN or infinite."""
    text = F.trim(col(c))
    x = F.when(text.rlike(DECIMAL), text).try_cast(kind)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def tokenize_tags(c: str | Column, sep: str = ",") -> Column:
    """Split on ``sep``, lower-case and trim each piece; repeats and empty pieces stay."""
    return F.transform(F.split(col(c), sep), lambda x: F.trim(F.lower(x)))


def squash_text(c: str | Column) -> Column:
    """Lower-case and remove every U+0020 space."""
    return F.replace(F.lower(col(c)), F.lit(" "), F.lit(""))


def bucket_category(c: str | Column, keep: Iterable[str] = KEPT_LANGUAGES, other: str = "else") -> Column:
    """Keep the listed values, map everything else (null too) to ``other``."""
    keep = list(keep)
    return F.when(col(c).isin(keep), col(c)).otherwise(F.lit(other))


def rescale(c: str | Column, source: tuple[float, float], target: tuple[float, float]) -> Column:
    """Linear map of ``source`` range onto ``target`` range (stars to 0..1, votes to stars...)."""
    (a, b), (x, y) = source, target
    return (col(c) - F.lit(a)) * F.lit(y - x) / F.lit(b - a) + F.lit(x)


def star_scale(vote: str | Column) -> Column:
    """A 0-10 catalog vote on the 0-5 star scale (one division, so 6.8 gives exactly 3.4)."""
    return col(vote) / F.lit((VOTE_MAX - VOTE_MIN) / (STAR_MAX - STAR_MIN))


def surrogate_id(c: str | Column) -> Column:
    """28-bit integer id of an account key: its MD5's first 7 hex digits as a number."""
    return F.conv(F.substring(F.md5(col(c)), 1, 7), 16, 10).cast("bigint")


def first_nonempty(*cols: str | Column) -> Column:
    """The first argument that is neither null nor the empty string."""
    return F.coalesce(*[F.nullif(col(c), F.lit("")) for c in cols])


def is_blank(c: str | Column) -> Column:
    """True when null, empty or only white space."""
    return col(c).isNull() | (F.length(F.regexp_replace(col(c), r"(?U)\s", "")) == 0)


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible number in [0, 1) from a seed and key columns (MD5 based).

    Depends only on the values, never on partitioning or row order.
    """
    key = F.concat_ws("|", F.lit(str(seed)), *[col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def utc_day(ts: str | Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_monday(ts: str | Column) -> Column:
    """Monday of a timestamp's week in UTC (1970-01-01 was a Thursday)."""
    days = F.unix_date(utc_day(ts))
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def long_date(c: str | Column) -> Column:
    """Long date such as ``January 5, 2024``."""
    return F.date_format(col(c), "MMMM d, yyyy")


def age_label(adult: str | Column) -> Column:
    """'18+' when the adult flag reads true (trimmed, any case), else 'PG-13'."""
    flag = F.lower(F.trim(col(adult).cast("string")))
    return F.when(flag == "true", F.lit("18+")).otherwise(F.lit("PG-13"))


def image_url(c: str | Column, base: str = POSTER_BASE) -> Column:
    """Full image link, null when the path is null or empty."""
    return F.when(F.nullif(col(c), F.lit("")).isNotNull(), F.concat(F.lit(base), col(c)))


def category_label(c: str | Column) -> Column:
    """``top_rated`` -> ``Top Rated``."""
    return F.initcap(F.replace(col(c), F.lit("_"), F.lit(" ")))
