"""Rating filters and per-item / per-user aggregates.

Ratings are an exported multiset: repeated rows all count. A score above 0 is
a valid rating (-1 marks watched-but-unrated); a score above 7 is a like.
Every aggregate here is a single hash aggregate with map-side partial
aggregation, so hot users or titles are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKE_ABOVE = 7


def valid(ratings: DataFrame) -> DataFrame:
    """Rows with a score: ``rating > 0`` (null, 0 and -1 dropped)."""
    return ratings.where(F.col("rating") > 0)


def liked(ratings: DataFrame, above: int = LIKE_ABOVE) -> DataFrame:
    """Rows that count as a like: ``rating > above``."""
    return ratings.where(F.col("rating") > above)


def user_liked_items(ratings: DataFrame, above: int = LIKE_ABOVE) -> DataFrame:
    """``user_id, item_ids``: each user's liked ids sorted, repeats kept."""
    return liked(ratings, above).groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids")
    )


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    return valid(ratings).groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    return valid(ratings).groupBy("item_id").agg(F.count("*").alias("n"))


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    return valid(ratings).groupBy("user_id").agg(F.count("*").alias("n"))


def rating_count_vs_mean(ratings: DataFrame) -> DataFrame:
    return valid(ratings).groupBy("item_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating")
    )
