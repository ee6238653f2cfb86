"""Item features: genre tokens, genre indexes, multi-hot arrays and the
min-max scaled mean rating.

Genre work is keyed by a vocabulary of tokens, usually small, so adaptive
execution broadcasts the token index; per-title lists are built with a
partial-aggregating ``collect_list`` and arrays are made by native array
functions, never a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import ratings


def genre_explode(titles: DataFrame) -> DataFrame:
    """``item_id, row_ord, token_pos, genre``: one row per comma-separated piece.

    Pieces are trimmed of spaces; empty and repeated pieces stay; a null genre
    gives no rows.
    """
    rows = titles.where(F.col("genre").isNotNull()).select(
        "item_id", "row_ord", F.posexplode(F.split("genre", ",")).alias("token_pos", "_g")
    )
    return rows.select("item_id", "row_ord", F.col("token_pos").cast("int"), F.trim("_g").alias("genre"))


def genre_index(titles: DataFrame) -> DataFrame:
    """``genre, n, genre_index``: 0-based rank by count desc, then genre."""
    counts = genre_explode(titles).groupBy("genre").agg(F.count("*").alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("genre"))
    return counts.select("genre", "n", (F.row_number().over(w) - 1).cast("int").alias("genre_index"))


def item_genre_indexes(titles: DataFrame) -> DataFrame:
    """``item_id, genre_indexes``: every token's index, sorted, repeats kept."""
    idx = genre_index(titles).select("genre", "genre_index")
    # the token vocabulary is usually tiny; adaptive execution broadcasts it
    # when it is, and the plan stays a shuffle join when it is not
    tokens = genre_explode(titles).join(idx, "genre")
    return tokens.groupBy("item_id").agg(F.sort_array(F.collect_list("genre_index")).alias("genre_indexes"))


def genre_multihot(titles: DataFrame) -> DataFrame:
    """``item_id, multihot``: 0/1 arrays of length (largest index + 1)."""
    width = genre_index(titles).agg(F.max("genre_index").alias("m"))
    # one row holding the array width, attached by broadcast
    lists = item_genre_indexes(titles).crossJoin(F.broadcast(width))
    hot = F.transform(
        F.sequence(F.lit(0), F.col("m")),
        lambda k: F.when(F.array_contains("genre_indexes", k), 1).otherwise(0),
    )
    return lists.select("item_id", hot.alias("multihot"))


def rating_minmax(ratings_df: DataFrame) -> DataFrame:
    """``item_id, scaled``: mean valid rating scaled to [0, 1] over all items.

    All items get 0.5 when every mean is equal.
    """
    means = ratings.item_mean_rating(ratings_df)
    bounds = means.agg(F.min("mean_rating").alias("_lo"), F.max("mean_rating").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise(
        (F.col("mean_rating") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    # one row of bounds, attached by broadcast
    return means.crossJoin(F.broadcast(bounds)).select("item_id", scaled.cast("float").alias("scaled"))


def item_features(titles: DataFrame, ratings_df: DataFrame, with_genres: bool = False) -> DataFrame:
    """Every catalog row whose id has valid ratings, plus ``scaled_rating``.

    With ``with_genres`` a ``genres_multihot`` array per id is added (null
    when the id has no genre token).
    """
    scaled = rating_minmax(ratings_df).withColumnRenamed("scaled", "scaled_rating")
    out = titles.join(scaled, "item_id", "inner")
    cols = ["item_id", "name", "genre", "type", "episodes", "rating", "members", "row_ord", "scaled_rating"]
    if with_genres:
        hot = genre_multihot(titles).withColumnRenamed("multihot", "genres_multihot")
        out = out.join(hot, "item_id", "left")
        cols.append("genres_multihot")
    return out.select(*cols)
