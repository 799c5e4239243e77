"""reelrank: recommendation data jobs on Spark.

Cleans a film catalog and rating tables, builds content features, finds similar
items, trains and evaluates ALS factor models, recommends unseen items to known
and new users, and keeps rating and search-history tables current from batch or
streaming change logs.  Every operator takes and returns DataFrames, so the same
call serves one user or all of them.
"""

__version__ = "0.1.0"
