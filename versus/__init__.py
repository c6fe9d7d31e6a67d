"""versus: pairwise entity analytics on Spark.

The library cleans entity rosters, validates list-valued tags against stored
catalogs, generates exhaustive or sampled pairs of entities, scores and labels
those pairs from category affinities and numeric stats, ranks entities by win
rate, and trains, evaluates and applies pairwise classifiers with Spark MLlib.

Every operator is a function from DataFrames to DataFrames; the named jobs in
:mod:`versus.plans` compose them over a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
