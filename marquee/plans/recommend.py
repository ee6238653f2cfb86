"""Recommendation jobs: one plan answers every request of a batch.

The flow is recall (user-vector neighbours, a popular sample, a high-rated
sample), deduplication in strategy order, a repeatable random rank, and the
catalog rows of the chosen titles. Per-request work happens on array columns
inside the request's row; the only shuffles are the neighbour search and the
final join to the catalog (broadcast by AQE while the catalog is small, and
split by AQE's skew handling when a few pool titles dominate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog, recall
from marquee.session import spread
from marquee.sources import tables

DETAIL_COLUMNS = ["name", "genre", "type", "episodes", "rating", "members"]


def popularity_lists(requests: DataFrame, titles: DataFrame, n: int = recall.LIST_SIZE) -> DataFrame:
    """Add ``pop_items`` and ``high_items``, the two pool samples."""
    df = recall.sample_pool(requests, recall.popular_pool(titles), "pop", "pop_items", n)
    return recall.sample_pool(df, recall.high_rated_pool(titles), "high", "high_items", n)


def cold_start(requests: DataFrame, titles: DataFrame, n: int = recall.LIST_SIZE) -> DataFrame:
    """Twenty ranked titles per request from the two popularity samples only."""
    lists = popularity_lists(spread(requests.select("query_id")), titles, n)
    lists = recall.union_lists(lists, [("pop_items", "popular"), ("high_items", "high_rated")])
    ranked = recall.rank_list(lists, "cands", "ranked", n)
    slots = recall.explode_list(ranked, "ranked", ["query_id"])
    return catalog.attach_details(slots, titles, ["query_id", "pos"])


def cold_start_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for users without a vector: popularity samples, ranked."""
    requests = tables.rec_requests(spark, data_dir, "recommend")
    return cold_start(requests, tables.titles(spark, data_dir))


def _cold_start_sql() -> str:
    from marquee.plans.recall_jobs import RECALL_HIGH_RATED_SQL, RECALL_POPULAR_SQL

    return f"""
WITH lists AS (
  SELECT query_id, 1 AS src, pos, item_id FROM ({RECALL_POPULAR_SQL})
  UNION ALL SELECT query_id, 2 AS src, pos, item_id FROM ({RECALL_HIGH_RATED_SQL})
),
firsts AS (SELECT query_id, item_id FROM lists GROUP BY query_id, item_id),
ranked AS (
  SELECT query_id, item_id,
         row_number() OVER (PARTITION BY query_id ORDER BY
           CAST(('0x' || substr(md5('42:rank:' || CAST(query_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 13))
                AS BIGINT), item_id) AS pos
  FROM firsts
),
cur AS (
  SELECT item_id, max_by(name, row_ord) AS name, max_by(genre, row_ord) AS genre, max_by(type, row_ord) AS type,
         max_by(episodes, row_ord) AS episodes, max_by(rating, row_ord) AS rating, max_by(members, row_ord) AS members
  FROM titles GROUP BY item_id
)
SELECT r.query_id, CAST(r.pos AS INT) AS pos, r.item_id, c.name, c.genre, c.type, c.episodes, c.rating, c.members
FROM ranked r LEFT JOIN cur c USING (item_id) WHERE r.pos <= 20
"""


COLD_START_RECOMMEND_SQL = _cold_start_sql()
