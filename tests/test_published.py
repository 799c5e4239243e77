"""Tables that several jobs share: merged and scored once, rebuilt when their inputs change."""

from reelrank.plans import recommend, tables

NAMES = ("rating_rows", "rating_log", "user_factors", "item_factors", "film_catalog")


def test_readers_share_the_merged_ratings(spark, sf_tiny):
    published = tables.apply_rating_changes(spark, sf_tiny).inputFiles()
    for job in (tables.enrich_rating_changes, tables.rated_list_pages, tables.user_profiles, tables.user_activity_summary):
        assert set(published) <= set(job(spark, sf_tiny).inputFiles()), job.__name__
