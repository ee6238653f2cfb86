"""Ranking recalled titles by preference, and measuring recommendation lists.

Both work on *candidates*: one row per request and recalled title, with
``query_id``, ``user_id``, ``pos`` (the place in the recall order) and
``item_id``. What is known of a user and a title, a score or the time of the
last visit, is computed once per distinct pair and joined to all requests that
hold the pair, so neither vectors nor histories are copied per request.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.recall import LIST_SIZE
from marquee.session import materialize, ship_package

#: pairs of users and titles that a task scores, and those whose vectors it looks up together
BLOCK_PAIRS, PAIRS_AT_ONCE = 1_000_000, 10_000


def _dot(a: str, b: str) -> Column:
    product = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(product, F.lit(0.0), lambda total, x: total + x)


def _with_direction(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector").where(_dot("vector", "vector") > 0)


def _rows_of(vectors: pa.Table, taste: bool, wanted: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of users or of titles, the row of each wanted id, and whether there is one."""
    rows = vectors.filter(pc.equal(vectors["taste"], taste)).sort_by("id")
    ids, wanted = rows["id"].to_numpy(), wanted.to_numpy()
    at = np.searchsorted(ids, wanted).clip(max=max(len(ids) - 1, 0))
    known = ids[at] == wanted if len(ids) else np.zeros(len(wanted), bool)
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(max(len(ids), 1), -1), at, known


def _block_scores(vectors: pa.Table, pairs: pa.Table) -> pa.Table:
    """Cosines of the pairs of some users with titles."""
    tastes, user, has_taste = _rows_of(vectors, True, pairs["user_id"])
    contents, item, has_content = _rows_of(vectors, False, pairs["item_id"])
    known = has_taste & has_content
    user, item, scores = user[known], item[known], np.zeros(np.count_nonzero(known))
    for start in range(0, len(scores), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        a, b = tastes[user[part]].astype(np.float64), contents[item[part]].astype(np.float64)
        product = lambda x, y: np.einsum("ij,ij->i", x, y)
        scores[part] = product(a, b) / (np.sqrt(product(a, a)) * np.sqrt(product(b, b)))
    return pairs.select(["user_id", "item_id"]).filter(pa.array(known)).append_column("score", pa.array(scores))


def preference_scores(pairs: DataFrame, user_vecs: DataFrame, item_vecs: DataFrame) -> DataFrame:
    """``user_id, item_id, score``: cosine of the user's and the title's vector.

    ``pairs`` has ``user_id, item_id``, repeats allowed; the vector tables have
    ``id, vector``. Pairs with a missing or an all-zero vector get no row.

    Users are dealt into blocks, and a task scores all pairs of a block. So a
    title's vector is sent once to each block that asks for it, not once per pair.
    """
    ship_package(pairs.sparkSession)
    tastes = materialize(_with_direction(user_vecs), "user-tastes")
    # ids alone are a small table, so that pairs of users without a vector go no further
    known = materialize(tastes.select(F.col("id").alias("user_id")), "taste-ids")
    asked = materialize(
        pairs.select("user_id", "item_id").where("item_id is not null").join(known, "user_id", "left_semi").distinct(), "scored-pairs"
    )
    blocks = max(1, math.ceil(asked.count() / BLOCK_PAIRS))
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int").alias("block")
    asked = asked.select(block("user_id"), "user_id", "item_id")
    contents = asked.select("block", F.col("item_id").alias("id")).distinct().join(_with_direction(item_vecs), "id")
    vectors = tastes.select(block("id"), F.lit(True).alias("taste"), "id", "vector").unionByName(
        contents.select("block", F.lit(False).alias("taste"), "id", "vector")
    )
    return vectors.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        _block_scores, "user_id long, item_id long, score double"
    )


def preference_places(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``score`` and ``place``, the rank by score within each request.

    Candidates without a score come last; these and equal scores keep their
    recall order. A request has a few dozen candidates at most.
    """
    best_first = Window.partitionBy("query_id").orderBy(F.desc_nulls_last("score"), "pos")
    return candidates.join(scores, ["user_id", "item_id"], "left").withColumn(
        "place", F.row_number().over(best_first).cast("int")
    )


def rank_by_preference(candidates: DataFrame, scores: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """``query_id, pos, item_id, score``: the ``n`` best candidates of each request."""
    return preference_places(candidates, scores).where(F.col("place") <= n).select(
        "query_id", F.col("place").alias("pos"), "item_id", "score"
    )


def with_opened(candidates: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``opened``: whether the user visited the title later than ``requested_at``.

    ``visits`` has ``user_id, item_id, happened_at``; the latest visit per user
    and title decides.
    """
    latest = visits.groupBy("user_id", "item_id").agg(F.max("happened_at").alias("latest"))
    opened = F.coalesce(F.col("latest") > F.col("requested_at"), F.lit(False))
    return candidates.join(latest, ["user_id", "item_id"], "left").withColumn("opened", opened).drop("latest")


def hit_rates(listed: DataFrame, visits: DataFrame | None, groups: list[str]) -> DataFrame:
    """How often users later open a title they were shown, per list.

    ``listed`` has one row per request and title with ``query_id, user_id,
    item_id, requested_at``, the array ``lists`` of the lists that hold the
    title, and the columns ``groups``, which are the same for all rows of a
    request. ``visits`` is as in ``with_opened``, or None when ``listed`` has
    ``opened`` already. A request is a hit when any of its titles was opened.
    Returns ``list``, the groups, ``n_requests``, ``n_hits`` and ``hit_rate``.
    """
    return (
        (listed if visits is None else with_opened(listed, visits))
        .select("query_id", *groups, F.explode("lists").alias("list"), F.col("opened").alias("hit"))
        .groupBy("query_id", "list", *groups).agg(F.bool_or("hit").alias("hit"))
        .groupBy("list", *groups).agg(F.count("*").alias("n_requests"), F.count_if("hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_requests"))
    )
