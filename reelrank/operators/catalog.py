"""Catalog cleaning, detail rows and catalog profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import first_nonempty, parse_number, tokenize_tags
from reelrank.operators.ranking import asc_key, desc_key, first_per_key

CLEAN_COLUMNS = ("item_id", "title", "genres", "vote_average", "adult", "original_language")


def clean_catalog(catalog: DataFrame, unknown_genre: str = "unknown") -> DataFrame:
    """One clean, scored row per item.

    The vote text is parsed after trimming; null, unparsable, NaN and zero votes
    are dropped (negative votes stay).  Null genres become ``unknown_genre``.
    When an id still has several rows, the greatest vote wins, then the smallest
    title, genres, adult and language in binary order with nulls last; this also
    collapses whole-row repeats.
    """
    vote = parse_number("vote_average", "float")
    scored = (
        catalog.select(
            F.col("id").alias("item_id"), "title",
            F.coalesce(F.col("genres"), F.lit(unknown_genre)).alias("genres"),
            vote.alias("vote_average"), "adult", "original_language",
        )
        .filter(F.col("vote_average").isNotNull() & ~F.isnan("vote_average") & (F.col("vote_average") != 0))
    )
    order = (desc_key("vote_average") + asc_key("title") + asc_key("genres")
             + asc_key("adult") + asc_key("original_language"))
    return first_per_key(scored, "item_id", order, list(CLEAN_COLUMNS[1:])).select(*CLEAN_COLUMNS)


def catalog_details(catalog: DataFrame, columns: Sequence[str] = ("title", "original_title", "poster_path",
                                                                   "backdrop_path", "overview", "release_date",
                                                                   "adult", "vote_average")) -> DataFrame:
    """One detail row per catalog id: the row with the greatest vote_count, then popularity.

    Adds ``display_title``: the first non-null, non-empty of title and original_title.
    """
    cols = list(dict.fromkeys(list(columns) + ["title", "original_title"]))
    best = first_per_key(catalog, "id", desc_key("vote_count") + desc_key("popularity"),
                         cols + ["vote_count", "popularity"])
    return best.select(F.col("id").alias("item_id"), *cols,
                       first_nonempty("title", "original_title").alias("display_title"))


def conflicting_ids(catalog: DataFrame) -> DataFrame:
    """Ids whose rows differ in some column (nulls equal each other).

    ``rows`` counts all rows of the id, ``variants`` its distinct whole rows and
    ``differing`` names, alphabetically, the columns that are not constant.
    Whole rows are first counted per distinct row, so the per-id step only sees
    distinct variants; constancy is tested with min/max instead of distinct counts.
    """
    cols = [c for c in catalog.columns if c != "id"]
    variants = catalog.groupBy(*catalog.columns).count()
    aggs = [F.sum("count").alias("rows"), F.count(F.lit(1)).alias("variants")]
    for c in cols:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"),
                 F.count(c).alias(f"_nn_{c}")]
    per_id = variants.groupBy("id").agg(*aggs).filter(F.col("variants") > 1)

    def differs(c: str):
        nn = F.col(f"_nn_{c}")
        mixed_null = (nn > 0) & (nn < F.col("variants"))
        return F.when(mixed_null | (F.col(f"_mn_{c}") != F.col(f"_mx_{c}")), F.lit(c))

    names = F.array(*[differs(c) for c in sorted(cols)])
    return per_id.select(
        F.col("id").alias("item_id"), "rows", "variants",
        F.filter(names, lambda x: x.isNotNull()).alias("differing"),
    )


def null_profile(df: DataFrame, stage: str, empties: bool = True) -> DataFrame:
    """Null (and empty-string) counts per column in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if empties:
            e = F.count_if(F.col(c) == "") if c in text_cols else F.lit(0).cast("bigint")
            aggs.append(e.alias(f"e_{c}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                 *([F.col(f"e_{c}").alias("empties")] if empties else []))
        for c in df.columns
    ]
    return (wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(stage).alias("stage"), "e.*", "rows"))


def genre_vocabulary(clean: DataFrame) -> DataFrame:
    """Distinct tags of the cleaned catalog with occurrences and distinct items."""
    per_item = (clean.select("item_id", F.explode(tokenize_tags("genres")).alias("tag"))
                .groupBy("item_id", "tag").count())
    return per_item.groupBy("tag").agg(F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("items"))
