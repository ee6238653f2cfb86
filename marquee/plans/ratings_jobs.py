"""Rating filters, per-title and per-user aggregates, and the data profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import profile, ratings
from marquee.sources import tables


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ratings(spark, data_dir)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings carrying a score (rating > 0)."""
    return ratings.valid(_ratings(spark, data_dir))


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that count as a like (rating > 7)."""
    return ratings.liked(_ratings(spark, data_dir))


def user_liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's liked titles as one sorted list."""
    return ratings.user_liked_items(_ratings(spark, data_dir))


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per title."""
    return ratings.item_mean_rating(_ratings(spark, data_dir))


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per title."""
    return ratings.item_rating_counts(_ratings(spark, data_dir))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user."""
    return ratings.user_rating_counts(_ratings(spark, data_dir))


def rating_count_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of valid ratings per title, side by side."""
    return ratings.rating_count_vs_mean(_ratings(spark, data_dir))


def ratings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct titles, users and score values of the export."""
    return profile.overview(_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of every score, unrated markers included."""
    return profile.rating_histogram(_ratings(spark, data_dir))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the valid scores."""
    return profile.rating_summary(_ratings(spark, data_dir))


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of valid ratings per title, 100 bins."""
    return profile.activity_histogram(_ratings(spark, data_dir), "item_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of valid ratings per user, 100 bins."""
    return profile.activity_histogram(_ratings(spark, data_dir), "user_id")


def item_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of valid ratings per title."""
    return profile.activity_summary(_ratings(spark, data_dir), "item_id")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of valid ratings per user."""
    return profile.activity_summary(_ratings(spark, data_dir), "user_id")


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each genre in the catalog, most frequent first."""
    return profile.genre_frequency(tables.titles(spark, data_dir))


def ratings_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile section in one table of ``section, row`` (row as JSON)."""
    return profile.profile_report(_ratings(spark, data_dir), tables.titles(spark, data_dir))


VALID_RATINGS_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE rating > 0"

LIKED_RATINGS_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE rating > 7"

USER_LIKED_ITEMS_SQL = """
SELECT user_id, list_sort(list(item_id)) AS item_ids FROM ratings WHERE rating > 7 GROUP BY user_id
"""

ITEM_MEAN_RATING_SQL = "SELECT item_id, avg(rating) AS mean_rating FROM ratings WHERE rating > 0 GROUP BY item_id"

ITEM_RATING_COUNTS_SQL = "SELECT item_id, count(*) AS n FROM ratings WHERE rating > 0 GROUP BY item_id"

USER_RATING_COUNTS_SQL = "SELECT user_id, count(*) AS n FROM ratings WHERE rating > 0 GROUP BY user_id"

RATING_COUNT_VS_MEAN_SQL = """
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings WHERE rating > 0 GROUP BY item_id
"""

RATINGS_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
       count(DISTINCT rating) AS n_values
FROM ratings
"""

RATING_SUMMARY_SQL = """
SELECT count(rating) AS n, avg(rating) AS mean, CASE WHEN count(rating) > 1 THEN stddev_samp(rating) END AS std,
       CAST(min(rating) AS DOUBLE) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, CAST(max(rating) AS DOUBLE) AS max
FROM ratings WHERE rating > 0
"""


def _activity_summary_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, count(*) AS n FROM ratings WHERE rating > 0 GROUP BY {key})
SELECT count(n) AS count, avg(n) AS mean, CASE WHEN count(n) > 1 THEN stddev_samp(n) END AS std,
       CAST(min(n) AS DOUBLE) AS min, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50,
       quantile_cont(n, 0.75) AS q75, CAST(max(n) AS DOUBLE) AS max
FROM c
"""


ITEM_ACTIVITY_SUMMARY_SQL = _activity_summary_sql("item_id")
USER_ACTIVITY_SUMMARY_SQL = _activity_summary_sql("user_id")


def _histogram_sql(values: str, bins: str, count_name: str) -> str:
    return f"""
WITH v AS ({values}),
s0 AS (SELECT min(x) AS mn, max(x) AS mx, {bins} AS b FROM v),
s AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0, b FROM s0),
w AS (SELECT lo0, (hi0 - lo0) / b AS w, b FROM s),
bins AS (SELECT CAST(i AS INT) AS bin, lo0 + i * w AS lo, lo0 + (i + 1) * w AS hi, b FROM w, range(0, (SELECT b FROM w)) t(i)),
cnt AS (
  SELECT bins.bin, count(v.x) AS c FROM bins LEFT JOIN v
    ON (v.x >= bins.lo AND v.x < bins.hi) OR (bins.bin = bins.b - 1 AND v.x >= bins.lo)
  GROUP BY bins.bin
)
SELECT bins.bin, bins.lo, bins.hi, CAST(cnt.c AS BIGINT) AS {count_name} FROM bins JOIN cnt USING (bin)
"""


RATING_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(rating AS DOUBLE) AS x FROM ratings WHERE rating IS NOT NULL", "2 * count(DISTINCT x) + 1", "n"
)
ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(count(*) AS DOUBLE) AS x FROM ratings WHERE rating > 0 GROUP BY item_id", "100", "n_items"
)
USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(count(*) AS DOUBLE) AS x FROM ratings WHERE rating > 0 GROUP BY user_id", "100", "n_users"
)

_TOKENS_SQL = """
SELECT item_id, row_ord, CAST(pos - 1 AS INT) AS token_pos, trim(tok, ' ') AS genre
FROM (SELECT item_id, row_ord, unnest(string_split(genre, ',')) AS tok,
             generate_subscripts(string_split(genre, ','), 1) AS pos
      FROM titles WHERE genre IS NOT NULL)
"""

GENRE_FREQUENCY_SQL = f"SELECT genre, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY genre"
