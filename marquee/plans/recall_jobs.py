"""Recall jobs over the request log: pools, samples and fixed lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import recall
from marquee.sources import tables


def high_rated_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thousand titles with the highest published rating."""
    return recall.high_rated_pool(tables.titles(spark, data_dir))


def popular_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thousand titles with the most community members."""
    return recall.popular_pool(tables.titles(spark, data_dir))


def recall_high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty titles per recommend request, sampled from the high-rated pool."""
    requests = tables.rec_requests(spark, data_dir, "recommend")
    return recall.recall_high_rated(requests, tables.titles(spark, data_dir))


def recall_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty titles per recommend request, sampled from the popular pool."""
    requests = tables.rec_requests(spark, data_dir, "recommend")
    return recall.recall_popular(requests, tables.titles(spark, data_dir))


def recall_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's first twenty titles for every recommend request."""
    requests = tables.rec_requests(spark, data_dir, "recommend")
    return recall.recall_first_n(requests, tables.titles(spark, data_dir))


def recall_id_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty titles at and after the requested id, for similar requests."""
    requests = tables.rec_requests(spark, data_dir, "similar")
    return recall.recall_id_neighbours(requests, tables.titles(spark, data_dir))


HIGH_RATED_POOL_SQL = """
WITH cur AS (
  SELECT item_id, max_by(rating, row_ord) AS rating FROM titles GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, item_id) AS INT) AS pos, item_id, rating
FROM cur ORDER BY rating DESC NULLS LAST, item_id LIMIT 1000
"""

POPULAR_POOL_SQL = """
WITH cur AS (
  SELECT item_id, max_by(members, row_ord) AS members FROM titles GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY members DESC NULLS LAST, item_id) AS INT) AS pos, item_id, members
FROM cur ORDER BY members DESC NULLS LAST, item_id LIMIT 1000
"""

RECALL_FIRST_N_SQL = """
WITH firsts AS (SELECT item_id, min(row_ord) AS o FROM titles GROUP BY item_id),
lst AS (SELECT item_id, CAST(row_number() OVER (ORDER BY o) AS INT) AS pos FROM firsts ORDER BY o LIMIT 20)
SELECT r.query_id, l.pos, l.item_id FROM rec_requests r CROSS JOIN lst l WHERE r.kind = 'recommend'
"""

RECALL_ID_NEIGHBOURS_SQL = """
WITH ids AS (SELECT DISTINCT item_id FROM titles),
rk AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS r FROM ids),
n AS (SELECT count(*) AS n FROM ids),
q AS (
  SELECT r.query_id, greatest(0, least(rk.r, n.n - 20)) AS s, least(20, n.n) AS m
  FROM rec_requests r JOIN rk ON r.item_id = rk.item_id CROSS JOIN n WHERE r.kind = 'similar'
)
SELECT q.query_id, CAST(rk.r - q.s + 1 AS INT) AS pos, rk.item_id
FROM q JOIN rk ON rk.r >= q.s AND rk.r < q.s + q.m
"""


def _sample_sql(salt: str, pool_sql: str) -> str:
    return f"""
WITH pool AS ({pool_sql}),
p AS (SELECT count(*) AS p FROM pool),
q AS (SELECT query_id FROM rec_requests WHERE kind = 'recommend'),
d AS (
  SELECT q.query_id, t.j,
         CAST(('0x' || substr(md5('42:{salt}:' || CAST(q.query_id AS VARCHAR) || ':' || CAST(t.j AS VARCHAR)), 1, 13))
              AS BIGINT) % p.p AS x
  FROM q, p, range(0, 2000) t(j)
),
f AS (SELECT query_id, x, min(j) AS j FROM d GROUP BY query_id, x),
r AS (SELECT query_id, x, row_number() OVER (PARTITION BY query_id ORDER BY j) AS pos FROM f)
SELECT r.query_id, CAST(r.pos AS INT) AS pos, pool.item_id
FROM r CROSS JOIN p JOIN pool ON pool.pos = r.x + 1
WHERE r.pos <= least(20, p.p)
"""


RECALL_HIGH_RATED_SQL = _sample_sql("high", HIGH_RATED_POOL_SQL)
RECALL_POPULAR_SQL = _sample_sql("pop", POPULAR_POOL_SQL)
