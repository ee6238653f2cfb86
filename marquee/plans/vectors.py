"""Vector-store, code-search and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog, lsh, ranking, ratings, recall
from marquee.operators.embeddings import history_means, user_means
from marquee.plans.events_jobs import EVENT_BACKFILL_SQL, refreshed_events, stored_events
from marquee.plans.recall_jobs import RECALL_HIGH_RATED_SQL, RECALL_POPULAR_SQL
from marquee.plans.recommend import DETAIL_COLUMNS, popularity_lists
from marquee.session import by_key, materialize, scratch_path
from marquee.sources import tables
from marquee.sources import vector_store as vs


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.text_import(tables.vector_store(spark, data_dir))


def embedding_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text vector store parsed into typed vectors."""
    return _store(spark, data_dir)


def embedding_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vectors written back in the store's text format."""
    return vs.text_export(_store(spark, data_dir))


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vector behind each recommend (user) and similar (title) request."""
    req = tables.rec_requests(spark, data_dir).where(F.col("kind").isin("recommend", "similar"))
    keyed = req.select(
        "query_id",
        "kind",
        F.when(F.col("kind") == "recommend", F.lit("user")).otherwise(F.lit("item")).alias("_ns"),
        F.when(F.col("kind") == "recommend", F.col("user_id")).otherwise(F.col("item_id")).alias("_id"),
    )
    store = _store(spark, data_dir).select(F.col("kind").alias("_ns"), F.col("id").alias("_id"), "vector")
    return keyed.join(store, ["_ns", "_id"], "left").select("query_id", "kind", "vector")


def item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.signatures(vs.item_vectors(_store(spark, data_dir)))


def lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """256-bit random-hyperplane codes of all item vectors."""
    return item_codes(spark, data_dir)


def _index(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("id").alias("nid"), "sig")


def similar(requests: DataFrame, codes: DataFrame, k: int = lsh.NEIGHBOURS) -> DataFrame:
    """Nearest codes to each requested title's own code, the title included.

    Requests whose title has no vector get no rows.
    """
    asked = requests.select("query_id", "item_id").join(
        codes.withColumnRenamed("id", "item_id"), "item_id", "inner"
    )
    # search once per distinct title, then fan out to its requests
    titles = asked.select(F.col("item_id").alias("qid"), "sig").dropDuplicates(["qid"])
    found = lsh.hamming_top_k(titles, _index(codes), k)
    return asked.select("query_id", F.col("item_id").alias("qid")).join(found, "qid").select(
        "query_id", "pos", F.col("nid").alias("item_id"), "distance"
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each similar request, the twenty nearest item codes."""
    requests = tables.rec_requests(spark, data_dir, "similar")
    return similar(requests, item_codes(spark, data_dir))


def similar_title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar titles, nearest first, with their current catalog rows."""
    requests = tables.rec_requests(spark, data_dir, "similar")
    found = similar(requests, item_codes(spark, data_dir))
    return catalog.attach_details(found, tables.titles(spark, data_dir), ["query_id", "pos", "distance"]).select(
        "query_id", "pos", "item_id", "distance", *DETAIL_COLUMNS
    )


def item_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest item codes for every item vector."""
    codes = item_codes(spark, data_dir)
    found = lsh.hamming_top_k(codes.select(F.col("id").alias("qid"), "sig"), _index(codes))
    return found.select(F.col("qid").alias("item_id"), "pos", F.col("nid").alias("neighbour_id"), "distance")


def _unit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = vs.item_vectors(_store(spark, data_dir))
    norm = F.aggregate(F.col("vector"), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x)
    return items.where(norm > 0)


def exact_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest item vectors by exact cosine, the answer codes approximate."""
    items = _unit_items(spark, data_dir)
    found = lsh.cosine_top_k(
        items.select(F.col("id").alias("qid"), "vector"), items.select(F.col("id").alias("nid"), "vector")
    )
    return found.select(F.col("qid").alias("item_id"), "pos", F.col("nid").alias("neighbour_id"), "cosine")


def lsh_neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each item's exact cosine neighbours that code search finds."""
    exact = exact_cosine_neighbours(spark, data_dir)
    approx = item_neighbour_table(spark, data_dir).select("item_id", "neighbour_id", F.lit(1).alias("_hit"))
    joined = exact.join(approx, ["item_id", "neighbour_id"], "left")
    agg = joined.groupBy("item_id").agg(
        F.count("*").cast("int").alias("n_exact"), F.count("_hit").cast("int").alias("n_found")
    )
    return agg.withColumn("recall", F.col("n_found") / F.col("n_exact"))


def user_code_lists(requests: DataFrame, store: DataFrame, codes: DataFrame, k: int = lsh.NEIGHBOURS) -> DataFrame:
    """``user_id, pos, item_id, distance``: nearest item codes to each
    requesting user's stored vector; one search per distinct user."""
    users = requests.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    uvecs = users.join(vs.user_vectors(store), "id", "inner")
    ucodes = lsh.signatures(uvecs)
    found = lsh.hamming_top_k(ucodes.select(F.col("id").alias("qid"), "sig"), _index(codes), k)
    return found.select(F.col("qid").alias("user_id"), "pos", F.col("nid").alias("item_id"), "distance")


def recall_user_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommend request, the nearest item codes to the user's vector."""
    requests = tables.rec_requests(spark, data_dir, "recommend")
    store = _store(spark, data_dir)
    lists = user_code_lists(requests, store, lsh.signatures(vs.item_vectors(store)))
    return requests.select("query_id", "user_id").join(lists, "user_id").select(
        "query_id", "pos", "item_id", "distance"
    )


def similar_items_by_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommend request, the item codes nearest the mean vector of
    the titles that the user clicked, as the stored events table has them."""
    requests = tables.rec_requests(spark, data_dir, "recommend").select("query_id", "user_id")
    clicks = refreshed_events(spark, data_dir).where("topic = 'clicks'").join(requests, "user_id", "left_semi")
    items = vs.item_vectors(_store(spark, data_dir))
    users = lsh.signatures(history_means(clicks, items)).select(F.col("id").alias("qid"), "sig")
    found = lsh.hamming_top_k(users, _index(lsh.signatures(items)))
    return requests.join(found.withColumnRenamed("qid", "user_id"), "user_id").select(
        "query_id", "pos", F.col("nid").alias("item_id"), "distance"
    )


def recall_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recommend request with its three recall lists as arrays."""
    requests = tables.rec_requests(spark, data_dir, "recommend").select("query_id", "user_id")
    titles = tables.titles(spark, data_dir)
    store = _store(spark, data_dir)
    lists = user_code_lists(requests, store, lsh.signatures(vs.item_vectors(store)))
    per_user = lists.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "item_id"))).getField("item_id").alias("user_items")
    )
    df = by_key(requests.join(per_user, "user_id", "left"), "query_id")
    return popularity_lists(df, titles)


_ORDER = [("user_items", "user_embedding"), ("pop_items", "popular"), ("high_items", "high_rated")]


def recall_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three recall lists concatenated in order, first occurrences kept."""
    df = recall.union_lists(recall_lists(spark, data_dir), _ORDER, "cands", "strategy")
    rows = df.select("query_id", F.posexplode(F.arrays_zip("cands", "strategy")).alias("_i", "_c"))
    return rows.select(
        "query_id",
        (F.col("_i") + 1).cast("int").alias("pos"),
        F.col("_c.cands").alias("item_id"),
        F.col("_c.strategy").alias("strategy"),
    )


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    df = recall.union_lists(recall_lists(spark, data_dir), _ORDER, "cands")
    return recall.explode_list(recall.rank_list(df, "cands", "ranked"), "ranked", ["query_id"])


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty of each request's recalled titles in repeatable random order."""
    return _ranked(spark, data_dir)


def _candidates(lists: DataFrame, *kept: str) -> DataFrame:
    """One row per request and recalled title, in recall order from 0."""
    return recall.union_lists(lists, _ORDER, "cands").select(
        "query_id", "user_id", *kept, F.posexplode("cands").alias("pos", "item_id")
    )


def preference_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's recalled titles, those nearest the user's vector first.

    The twenty best are kept. Requests of users without a usable vector get
    the first recalled titles, without a score.
    """
    store = _store(spark, data_dir)
    found = materialize(_candidates(recall_lists(spark, data_dir)), "recalled-titles")
    scores = ranking.preference_scores(found, vs.user_vectors(store), vs.item_vectors(store))
    return ranking.rank_by_preference(found, scores)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests whose user later opened a title of the list, for
    every recall list and for random and preference ranking, apart for users
    with and without a vector."""
    store = _store(spark, data_dir)
    users = vs.user_vectors(store)
    times = tables.rec_requests(spark, data_dir, "recommend").where("user_id is not null").select("query_id", "requested_at")
    lists = recall.rank_list(
        recall.union_lists(recall_lists(spark, data_dir), _ORDER, "cands"), "cands", "random_items"
    ).join(times, "query_id").join(users.select(F.col("id").alias("user_id"), F.lit(True).alias("has_vector")), "user_id", "left")
    sources = [*_ORDER, ("random_items", "random")]
    found = materialize(lists.select(
        "query_id", "user_id", "requested_at", F.coalesce("has_vector", F.lit(False)).alias("has_vector"),
        *(c for c, _ in sources), F.posexplode("cands").alias("pos", "item_id"),
    ).select(
        "query_id", "user_id", "requested_at", "has_vector", "pos", "item_id",
        *(F.coalesce(F.array_contains(c, F.col("item_id")), F.lit(False)).alias(name) for c, name in sources),
    ), "recalled-titles")
    scores = ranking.preference_scores(found, users, vs.item_vectors(store))
    names = [F.when(F.col(name), name) for _, name in sources]
    names.append(F.when(F.col("place") <= recall.LIST_SIZE, "preference"))
    # visits and scores are joined by the same key, so the titles move once for both
    opened = ranking.with_opened(found, stored_events(spark, data_dir)).drop("requested_at")
    listed = ranking.preference_places(opened, scores).withColumn("lists", F.array_compact(F.array(*names)))
    return ranking.hit_rates(listed, None, ["has_vector"]).select(
        "list", "has_vector", "n_requests", "n_hits", "hit_rate"
    )


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty recommended titles with details for every recommend request."""
    slots = _ranked(spark, data_dir)
    return catalog.attach_details(slots, tables.titles(spark, data_dir), ["query_id", "pos"])


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each liking user's mean of the stored vectors of the titles they liked."""
    liked = ratings.liked(tables.ratings(spark, data_dir))
    return user_means(liked, vs.item_vectors(_store(spark, data_dir)))


def refresh_users(store: DataFrame, liked: DataFrame) -> DataFrame:
    """The store with user vectors recomputed from likes and stored item vectors."""
    fresh = user_means(liked, vs.item_vectors(store)).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "vector"
    )
    return vs.upsert(store, fresh)


def user_vector_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed user vectors and save the store as a new version."""
    store = _store(spark, data_dir)
    root = scratch_path(spark, "vector-store")
    vs.save_version(store, root)
    current = vs.read_current(spark, root)
    updated = refresh_users(current, ratings.liked(tables.ratings(spark, data_dir)))
    vs.save_version(updated, root)
    return vs.read_current(spark, root)


EMBEDDING_TEXT_IMPORT_SQL = """
SELECT kind, CAST(key AS BIGINT) AS id,
       CASE WHEN value = '' THEN NULL ELSE CAST(string_split(value, ':') AS FLOAT[]) END AS vector
FROM vector_store
"""

EMBEDDING_LOOKUP_SQL = f"""
WITH s AS ({EMBEDDING_TEXT_IMPORT_SQL})
SELECT r.query_id, r.kind, s.vector
FROM rec_requests r LEFT JOIN s
  ON s.kind = CASE WHEN r.kind = 'recommend' THEN 'user' ELSE 'item' END
 AND s.id = CASE WHEN r.kind = 'recommend' THEN r.user_id ELSE r.item_id END
WHERE r.kind IN ('recommend', 'similar')
"""

USER_EMBEDDINGS_SQL = f"""
WITH iv AS (SELECT id, vector FROM ({EMBEDDING_TEXT_IMPORT_SQL}) WHERE kind = 'item' AND vector IS NOT NULL),
l AS (SELECT user_id, item_id FROM ratings WHERE rating > 7),
users AS (SELECT DISTINCT user_id FROM l),
e AS (
  SELECT l.user_id, generate_subscripts(iv.vector, 1) AS i, unnest(iv.vector) AS x
  FROM l JOIN iv ON l.item_id = iv.id
),
d AS (SELECT user_id, i, avg(x) AS x FROM e GROUP BY user_id, i),
m AS (SELECT user_id, list(CAST(x AS FLOAT) ORDER BY i) AS vector FROM d GROUP BY user_id)
SELECT u.user_id, coalesce(m.vector, CAST(list_transform(range(128), lambda k: 0.0) AS FLOAT[])) AS vector
FROM users u LEFT JOIN m USING (user_id)
"""


def _stored_sql(kind: str) -> str:
    return f"SELECT id, vector FROM ({EMBEDDING_TEXT_IMPORT_SQL}) WHERE kind = '{kind}' AND vector IS NOT NULL"


def _codes_sql(vectors: str) -> str:
    """Codes of the vectors that the statement ``vectors`` gives."""
    return f"""
WITH iv AS ({vectors}),
planes AS (
  SELECT b, d,
         CASE WHEN CAST(('0x' || substr(md5('42:lsh:' || CAST(b AS VARCHAR) || ':' || CAST(d AS VARCHAR)), 1, 13)) AS BIGINT)
                   % 2 = 0 THEN 1.0 ELSE -1.0 END AS s
  FROM range(256) t1(b), range(128) t2(d)
),
e AS (SELECT id, generate_subscripts(vector, 1) - 1 AS d, unnest(vector) AS x FROM iv),
proj AS (SELECT e.id, p.b, sum(CAST(e.x AS DOUBLE) * p.s) AS v FROM e JOIN planes p USING (d) GROUP BY e.id, p.b),
words AS (
  SELECT id, b // 32 AS w, CAST(sum(CASE WHEN v >= 0 THEN CAST(1 AS BIGINT) << CAST(b % 32 AS BIGINT) ELSE 0 END) AS BIGINT)
         AS word
  FROM proj GROUP BY id, b // 32
)
SELECT id, list(word ORDER BY w) AS sig FROM words GROUP BY id
"""


LSH_SIGNATURES_SQL = _codes_sql(_stored_sql("item"))


def _nearest_sql(queries: str, key: str) -> str:
    """Top 20 item codes by Hamming distance for ``queries(qid, sig)``."""
    return f"""
WITH q AS ({queries}), c AS ({LSH_SIGNATURES_SQL}),
d AS (
  SELECT q.qid, c.id AS nid,
         CAST(list_sum(list_transform(range(1, 9), lambda i: bit_count(xor(q.sig[i], c.sig[i])))) AS INT) AS distance
  FROM q, c
),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY distance, nid) AS pos FROM d)
SELECT qid AS {key}, CAST(pos AS INT) AS pos, nid, distance FROM r WHERE pos <= 20
"""


ITEM_NEIGHBOUR_TABLE_SQL = f"""
SELECT item_id, pos, nid AS neighbour_id, distance
FROM ({_nearest_sql(f"SELECT id AS qid, sig FROM ({LSH_SIGNATURES_SQL})", "item_id")})
"""

SIMILAR_ITEMS_SQL = f"""
WITH n AS ({_nearest_sql(f"SELECT id AS qid, sig FROM ({LSH_SIGNATURES_SQL})", "item_id")})
SELECT r.query_id, n.pos, n.nid AS item_id, n.distance
FROM rec_requests r JOIN n ON r.item_id = n.item_id WHERE r.kind = 'similar'
"""

RECALL_USER_EMBEDDING_SQL = f"""
WITH n AS ({_nearest_sql(f"SELECT id AS qid, sig FROM ({_codes_sql(_stored_sql('user'))})", "user_id")})
SELECT r.query_id, n.pos, n.nid AS item_id, n.distance
FROM rec_requests r JOIN n ON r.user_id = n.user_id WHERE r.kind = 'recommend'
"""

_CLICKED_SQL = f"""
WITH iv AS ({_stored_sql("item")}),
e AS (
  SELECT c.user_id, generate_subscripts(iv.vector, 1) AS i, unnest(iv.vector) AS x
  FROM ({EVENT_BACKFILL_SQL}) c JOIN iv ON c.item_id = iv.id WHERE c.topic = 'clicks'
),
d AS (SELECT user_id, i, avg(x) AS x FROM e GROUP BY user_id, i)
SELECT user_id AS id, list(CAST(x AS FLOAT) ORDER BY i) AS vector FROM d
WHERE user_id IN (SELECT user_id FROM rec_requests WHERE kind = 'recommend') GROUP BY user_id
"""

SIMILAR_ITEMS_BY_USER_HISTORY_SQL = f"""
WITH n AS ({_nearest_sql(f"SELECT id AS qid, sig FROM ({_codes_sql(_CLICKED_SQL)})", "user_id")})
SELECT r.query_id, n.pos, n.nid AS item_id, n.distance
FROM rec_requests r JOIN n ON r.user_id = n.user_id WHERE r.kind = 'recommend'
"""


def _union_sql() -> str:
    return f"""
WITH lists AS (
  SELECT query_id, 1 AS src, pos, item_id FROM ({RECALL_USER_EMBEDDING_SQL})
  UNION ALL SELECT query_id, 2 AS src, pos, item_id FROM ({RECALL_POPULAR_SQL})
  UNION ALL SELECT query_id, 3 AS src, pos, item_id FROM ({RECALL_HIGH_RATED_SQL})
),
firsts AS (
  SELECT query_id, item_id, min(src * 1000 + pos) AS o, arg_min(src, src * 1000 + pos) AS src
  FROM lists GROUP BY query_id, item_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY o) AS INT) AS pos, item_id,
       CASE src WHEN 1 THEN 'user_embedding' WHEN 2 THEN 'popular' ELSE 'high_rated' END AS strategy
FROM firsts
"""


RECALL_UNION_SQL = _union_sql()

RANK_CANDIDATES_SQL = f"""
WITH u AS ({RECALL_UNION_SQL}),
r AS (
  SELECT query_id, item_id,
         row_number() OVER (PARTITION BY query_id ORDER BY
           CAST(('0x' || substr(md5('42:rank:' || CAST(query_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 13))
                AS BIGINT), item_id) AS pos
  FROM u
)
SELECT query_id, CAST(pos AS INT) AS pos, item_id FROM r WHERE pos <= 20
"""

_CURRENT_SQL = """
SELECT item_id, max_by(name, row_ord) AS name, max_by(genre, row_ord) AS genre, max_by(type, row_ord) AS type,
       max_by(episodes, row_ord) AS episodes, max_by(rating, row_ord) AS rating, max_by(members, row_ord) AS members
FROM titles GROUP BY item_id
"""

RECOMMEND_FOR_USERS_SQL = f"""
SELECT r.query_id, r.pos, r.item_id, c.name, c.genre, c.type, c.episodes, c.rating, c.members
FROM ({RANK_CANDIDATES_SQL}) r LEFT JOIN ({_CURRENT_SQL}) c USING (item_id)
"""

SIMILAR_TITLE_DETAILS_SQL = f"""
SELECT s.query_id, s.pos, s.item_id, s.distance, c.name, c.genre, c.type, c.episodes, c.rating, c.members
FROM ({SIMILAR_ITEMS_SQL}) s LEFT JOIN ({_CURRENT_SQL}) c USING (item_id)
"""

USER_VECTOR_REFRESH_SQL = f"""
WITH s AS ({EMBEDDING_TEXT_IMPORT_SQL}), u AS ({USER_EMBEDDINGS_SQL})
SELECT kind, id, vector FROM s WHERE NOT (kind = 'user' AND id IN (SELECT user_id FROM u))
UNION ALL SELECT 'user' AS kind, user_id AS id, vector FROM u
"""

EXACT_COSINE_NEIGHBOURS_SQL = f"""
WITH iv AS (SELECT id, CAST(vector AS DOUBLE[]) AS v FROM ({EMBEDDING_TEXT_IMPORT_SQL})
            WHERE kind = 'item' AND vector IS NOT NULL),
n AS (SELECT id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM iv),
z AS (SELECT * FROM n WHERE norm > 0),
d AS (
  SELECT a.id AS item_id, b.id AS neighbour_id,
         list_sum(list_transform(range(1, len(a.v) + 1), lambda i: a.v[i] * b.v[i])) / (a.norm * b.norm) AS cosine
  FROM z a, z b
),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, neighbour_id) AS pos FROM d)
SELECT item_id, CAST(pos AS INT) AS pos, neighbour_id, cosine FROM r WHERE pos <= 20
"""

PREFERENCE_RANKING_SQL = f"""
WITH n AS (
  SELECT kind, id, CAST(vector AS DOUBLE[]) AS v, sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * x))) AS norm
  FROM ({EMBEDDING_TEXT_IMPORT_SQL}) WHERE vector IS NOT NULL
),
u AS (SELECT c.*, r.user_id FROM ({RECALL_UNION_SQL}) c JOIN rec_requests r USING (query_id)),
s AS (
  SELECT u.query_id, u.item_id, u.pos AS o,
         list_sum(list_transform(range(1, 129), lambda i: a.v[i] * b.v[i])) / (a.norm * b.norm) AS score
  FROM u LEFT JOIN (SELECT * FROM n WHERE kind = 'user' AND norm > 0) a ON a.id = u.user_id
         LEFT JOIN (SELECT * FROM n WHERE kind = 'item' AND norm > 0) b ON b.id = u.item_id
),
p AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC NULLS LAST, o) AS pos FROM s)
SELECT query_id, CAST(pos AS INT) AS pos, item_id, score FROM p WHERE pos <= 20
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH l AS (
  SELECT 'user_embedding' AS list, query_id, item_id FROM ({RECALL_USER_EMBEDDING_SQL})
  UNION ALL SELECT 'random', query_id, item_id FROM ({RANK_CANDIDATES_SQL})
  UNION ALL SELECT 'preference', query_id, item_id FROM ({PREFERENCE_RANKING_SQL})
  UNION ALL SELECT 'popular', query_id, item_id FROM ({RECALL_POPULAR_SQL})
  UNION ALL SELECT 'high_rated', query_id, item_id FROM ({RECALL_HIGH_RATED_SQL})
),
e AS ({EVENT_BACKFILL_SQL}),
h AS (
  SELECT l.list, l.query_id, r.user_id IN ({_stored_sql("user").replace("id, vector", "id", 1)}) AS has_vector,
         bool_or(coalesce(e.happened_at > r.requested_at, false)) AS hit
  FROM l JOIN rec_requests r USING (query_id) LEFT JOIN e ON e.user_id = r.user_id AND e.item_id = l.item_id
  WHERE r.user_id IS NOT NULL GROUP BY ALL
)
SELECT list, has_vector, count(*) AS n_requests, count(*) FILTER (hit) AS n_hits, count(*) FILTER (hit) / count(*) AS hit_rate
FROM h GROUP BY list, has_vector
"""
