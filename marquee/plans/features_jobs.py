"""Feature jobs: genre tokens and indexes, scaled ratings, feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features
from marquee.plans.ratings_jobs import _TOKENS_SQL
from marquee.session import scratch_path
from marquee.sources import csv_files, tables


def genre_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of every catalog row."""
    return features.genre_explode(tables.titles(spark, data_dir))


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0-based index per genre, most frequent first."""
    return features.genre_index(tables.titles(spark, data_dir))


def item_genre_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted genre indexes of every catalog title."""
    return features.item_genre_indexes(tables.titles(spark, data_dir))


def genre_multihot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed-length 0/1 genre array per title."""
    return features.genre_multihot(tables.titles(spark, data_dir))


def rating_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per title, min-max scaled into [0, 1]."""
    return features.rating_minmax(tables.ratings(spark, data_dir))


def write_features(df: DataFrame, path: str) -> DataFrame:
    """Write a feature table as CSV (replacing ``path``) and read it back."""
    csv_files.write_csv(df, path)
    return csv_files.read_back(df.sparkSession, path, df)


def item_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Catalog rows plus the scaled mean rating, delivered as a CSV file."""
    df = features.item_features(tables.titles(spark, data_dir), tables.ratings(spark, data_dir))
    return write_features(df, out_path or scratch_path(spark, "item-features"))


def item_features_with_genres(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature file with a genre multi-hot array per title."""
    df = features.item_features(tables.titles(spark, data_dir), tables.ratings(spark, data_dir), with_genres=True)
    return write_features(df, out_path or scratch_path(spark, "item-features-genres"))


GENRE_EXPLODE_SQL = _TOKENS_SQL

GENRE_INDEX_SQL = f"""
WITH c AS (SELECT genre, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY genre)
SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre) - 1 AS INT) AS genre_index FROM c
"""

ITEM_GENRE_INDEXES_SQL = f"""
WITH t AS ({_TOKENS_SQL}), gi AS ({GENRE_INDEX_SQL})
SELECT t.item_id, list_sort(list(gi.genre_index)) AS genre_indexes FROM t JOIN gi USING (genre) GROUP BY t.item_id
"""

GENRE_MULTIHOT_SQL = f"""
WITH ig AS ({ITEM_GENRE_INDEXES_SQL}), m AS (SELECT max(genre_index) AS m FROM ({GENRE_INDEX_SQL}))
SELECT item_id, list_transform(range(0, m.m + 1), lambda k: CASE WHEN list_contains(genre_indexes, k) THEN 1 ELSE 0 END)
       AS multihot
FROM ig, m
"""

RATING_MINMAX_SQL = """
WITH m AS (SELECT item_id, avg(rating) AS mr FROM ratings WHERE rating > 0 GROUP BY item_id),
b AS (SELECT min(mr) AS lo, max(mr) AS hi FROM m)
SELECT item_id, CAST(CASE WHEN hi = lo THEN 0.5 ELSE (mr - lo) / (hi - lo) END AS FLOAT) AS scaled FROM m, b
"""

ITEM_FEATURES_SQL = f"""
WITH s AS ({RATING_MINMAX_SQL})
SELECT t.item_id, t.name, t.genre, t.type, t.episodes, t.rating, t.members, t.row_ord, s.scaled AS scaled_rating
FROM titles t JOIN s USING (item_id)
"""

ITEM_FEATURES_WITH_GENRES_SQL = f"""
WITH f AS ({ITEM_FEATURES_SQL}), h AS ({GENRE_MULTIHOT_SQL})
SELECT f.*, h.multihot AS genres_multihot FROM f LEFT JOIN h USING (item_id)
"""
