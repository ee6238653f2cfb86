"""Ranking by preference and hit rates against plain Python. All rows are
made up for the tests."""

import math
import random

from marquee.operators import ranking


def cosine(a, b):
    if a is None or b is None or not any(a) or not any(b):
        return None
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


def test_best_matches_come_first_and_the_rest_keep_their_order(spark):
    rng = random.Random(6)
    users = {1: [1.0, 0.0], 2: [0.5, 2.0], 3: [0.0, 0.0]}
    items = {i: [float(rng.randrange(-2, 3)), float(rng.randrange(3))] for i in range(30)}
    items[7] = [0.0, 0.0]
    lists = {q: (q % 5 or None, rng.sample(range(40), rng.randrange(1, 35))) for q in range(40)}
    rows = [(q, u, pos, i) for q, (u, found) in lists.items() for pos, i in enumerate(found)]
    candidates = spark.createDataFrame(rows, "query_id long, user_id long, pos int, item_id long")
    vectors = [spark.createDataFrame(list(v.items()), "id long, vector array<float>") for v in (users, items)]
    scores = ranking.preference_scores(candidates, *vectors)
    got = ranking.rank_by_preference(candidates, scores, 20).collect()
    want = []
    for q, (user, found) in lists.items():
        scored = [(cosine(users.get(user), items.get(i)), i) for i in found]
        scored.sort(key=lambda s: -math.inf if s[0] is None else -round(s[0], 12))
        known = [s for s in scored if s[0] is not None]
        want += [(q, pos, i) for pos, (_, i) in enumerate((known + [s for s in scored if s[0] is None])[:20], 1)]
    assert sorted((r.query_id, r.pos, r.item_id) for r in got) == sorted(want)
    assert all(r.score is None or -1.000001 < r.score < 1.000001 for r in got)


def test_vectors_are_sent_per_block_not_per_pair(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_PAIRS", 500)
    vectors = spark.range(1, 61).selectExpr("id", "array(float(id), 1f, float(id % 7)) as vector")
    pairs = spark.range(3600).selectExpr("id div 60 + 1 as user_id", "id % 60 + 1 as item_id")
    scores = ranking.preference_scores(pairs.union(pairs), vectors, vectors)
    got = {(r.user_id, r.item_id): r.score for r in scores.collect()}
    known = {r.id: r.vector for r in vectors.collect()}
    assert scores.count() == len(got) == 3600
    assert all(math.isclose(score, cosine(known[u], known[i]), abs_tol=1e-9) for (u, i), score in got.items())
    # no join puts a vector beside each pair
    assert "FlatMapCoGroupsInArrow" in scores._jdf.queryExecution().optimizedPlan().toString()


def test_only_later_visits_are_hits(spark):
    listed = spark.sql("""
        SELECT * FROM VALUES
          (1L, 10L, 100L, timestamp_seconds(50), array('a', 'b')), (1L, 10L, 101L, timestamp_seconds(50), array('a')),
          (2L, 10L, 100L, timestamp_seconds(60), array('b')), (3L, 11L, 100L, timestamp_seconds(0), array('a'))
        AS t(query_id, user_id, item_id, requested_at, lists)""").selectExpr("*", "user_id = 10 AS known")
    visits = spark.sql("""
        SELECT * FROM VALUES (10L, 100L, timestamp_seconds(60)), (10L, 100L, timestamp_seconds(9)),
          (10L, 101L, timestamp_seconds(70)), (12L, 100L, timestamp_seconds(99)) AS t(user_id, item_id, happened_at)""")
    got = {(r.list, r.known): (r.n_requests, r.n_hits, r.hit_rate) for r in ranking.hit_rates(listed, visits, ["known"]).collect()}
    # equal times are no hit, and several visits of one request count once
    assert got == {("a", True): (1, 1, 1.0), ("b", True): (2, 1, 0.5), ("a", False): (1, 0, 0.0)}
    # titles marked beforehand count alike
    marked = ranking.hit_rates(ranking.with_opened(listed, visits).drop("requested_at"), None, ["known"])
    assert {(r.list, r.known): (r.n_requests, r.n_hits, r.hit_rate) for r in marked.collect()} == got
