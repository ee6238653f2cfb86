"""Hand-worked cases on small inputs built here (all values are made up)."""

import json
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.functions.html_fields import page_fields
from marquee.operators import catalog, embeddings, features, graph, lsh, profile, ratings, recall
from marquee.operators.embeddings import neighbour_cosines, user_means
from marquee.sources import vector_store as vs

TITLES = [
    (30, "Gamma", "Action, Drama", "TV", "12", 8.5, 500, 0),
    (10, 'Alpha "A", the first', "Action, Comedy", "Movie", "1", 9.0, 100, 1),
    (50, "Epsilon", None, "OVA", "Unknown", None, 900, 2),
    (20, "Beta", "Drama,Action", "TV", "24", 8.5, 500, 3),
    (40, "Delta", "Comedy", "TV", "13", 6.0, 50, 4),
]
TITLE_SCHEMA = "item_id long, name string, genre string, type string, episodes string, rating double, members long, row_ord long"
RATINGS = [
    (1, 10, 9), (1, 20, 8), (1, 30, 10), (2, 10, 8), (2, 10, 9), (2, 20, 10),
    (3, 20, 7), (3, 30, -1), (4, 40, 8), (5, 40, 2), (5, 50, -1),
]
RATING_SCHEMA = "user_id long, item_id long, rating int"


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(TITLES, TITLE_SCHEMA)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(RATINGS, RATING_SCHEMA)


def test_filters_and_means(rates):
    assert ratings.valid(rates).count() == 9
    assert ratings.liked(rates).count() == 7
    means = {r.item_id: r.mean_rating for r in ratings.item_mean_rating(rates).collect()}
    assert means == pytest.approx({10: 26 / 3, 20: 25 / 3, 30: 10.0, 40: 5.0})


def test_minmax_and_features(rates, titles):
    scaled = {r.item_id: r.scaled for r in features.rating_minmax(rates).collect()}
    assert scaled == pytest.approx({10: 11 / 15, 20: 2 / 3, 30: 1.0, 40: 0.0}, abs=1e-6)
    feats = features.item_features(titles, rates)
    assert sorted(r.item_id for r in feats.collect()) == [10, 20, 30, 40]


def test_profile(rates, titles):
    o = profile.overview(rates).first()
    assert (o.n_rows, o.n_items, o.n_users, o.n_values) == (11, 5, 5, 6)
    h = [r.n for r in profile.rating_histogram(rates).orderBy("bin").collect()]
    assert h == [2, 0, 0, 1, 0, 0, 0, 0, 0, 1, 3, 2, 2]
    s = profile.rating_summary(rates).first()
    assert (s.n, s.min, s.q25, s.q50, s.q75, s.max) == (9, 2.0, 8.0, 8.0, 9.0, 10.0)
    assert s.mean == pytest.approx(7.888889, abs=1e-6)
    assert s.std == pytest.approx(2.420973, abs=1e-6)
    g = [(r.genre, r.n) for r in profile.genre_frequency(titles).collect()]
    assert g == [("Action", 3), ("Comedy", 2), ("Drama", 2)]


def test_constant_histogram(spark):
    df = spark.createDataFrame([(5,), (5,)], "v int")
    rows = profile.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].lo == 4.5 and rows[-1].hi == 5.5


def test_genre_multihot(titles):
    hot = {r.item_id: r.multihot for r in features.genre_multihot(titles).collect()}
    assert hot == {10: [1, 1, 0], 20: [1, 0, 1], 30: [1, 0, 1], 40: [0, 1, 0]}


def test_graph(rates):
    edges = {(r.src, r.dst): r.weight for r in graph.cooccurrence_edges(rates).collect()}
    assert edges == {(10, 20): 3, (20, 10): 3, (10, 30): 1, (30, 10): 1, (20, 30): 1, (30, 20): 1}
    e = graph.cooccurrence_edges(rates)
    probs = {(r.src, r.dst): r.prob for r in graph.transition_probs(e).collect()}
    assert probs[(10, 20)] == 0.75 and probs[(10, 30)] == 0.25 and probs[(30, 10)] == 0.5
    ent = {r.item_id: r.prob for r in graph.entrance_probs(e).collect()}
    assert ent == pytest.approx({10: 0.4, 20: 0.4, 30: 0.2})


def test_heavy_user_chunks_give_same_edges(spark):
    rows = [(1, i, 9) for i in range(40)] + [(1, 3, 8), (2, 3, 9), (2, 5, 9)]
    df = spark.createDataFrame(rows, RATING_SCHEMA)
    whole = sorted(graph.cooccurrence_edges(df).collect())
    split = sorted(graph.cooccurrence_edges(df, chunk=7).collect())
    assert whole == split
    assert dict(((r.src, r.dst), r.weight) for r in whole)[(3, 5)] == 2 + 1


def test_user_means(spark, rates):
    items = spark.createDataFrame([(10, [1.0, 0.0]), (20, [0.0, 1.0])], "id long, vector array<float>")
    got = {r.user_id: r.vector for r in user_means(ratings.liked(rates), items, dim=2).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1] == pytest.approx([0.5, 0.5])
    assert got[2] == pytest.approx([2 / 3, 1 / 3])
    assert got[4] == [0.0, 0.0]


def test_pools_and_fixed_lists(spark, titles):
    assert [r.item_id for r in recall.high_rated_pool(titles).orderBy("pos").collect()] == [10, 20, 30, 40, 50]
    assert [r.item_id for r in recall.popular_pool(titles).orderBy("pos").collect()] == [50, 20, 30, 10, 40]
    req = spark.createDataFrame([(1, 20), (2, 50), (3, 99), (4, None)], "query_id long, item_id long")
    got = recall.recall_id_neighbours(req, titles, n=3).orderBy("query_id", "pos").collect()
    assert [(r.query_id, r.item_id) for r in got] == [(1, 20), (1, 30), (1, 40), (2, 30), (2, 40), (2, 50)]
    firsts = recall.recall_first_n(req.select("query_id"), titles, n=2).where("query_id = 1").orderBy("pos")
    assert [r.item_id for r in firsts.collect()] == [30, 10]


def test_samples_are_distinct_pool_members(spark, titles):
    req = spark.range(200).withColumnRenamed("id", "query_id")
    got = recall.sample_pool(req, recall.popular_pool(titles), "pop", "items", n=20).collect()
    for r in got:
        assert sorted(r["items"]) == [10, 20, 30, 40, 50]


def test_union_and_details(spark, titles):
    df = spark.createDataFrame([(1, [20, 10], [50, 20], [10, 30])], "query_id long, a array<long>, b array<long>, c array<long>")
    out = recall.union_lists(df, [("a", "user_embedding"), ("b", "popular"), ("c", "high_rated")], "cands", "why").first()
    assert out.cands == [20, 10, 50, 30]
    assert out.why == ["user_embedding", "user_embedding", "popular", "high_rated"]
    slots = spark.createDataFrame([(1, 1, 20), (1, 2, 99), (1, 3, 40)], "query_id long, pos int, item_id long")
    got = catalog.attach_details(slots, titles, ["query_id", "pos"]).orderBy("pos").collect()
    assert [r.name for r in got] == ["Beta", None, "Delta"]


def test_frontier_and_merge(spark, titles):
    details = spark.createDataFrame(
        [(10, ["a"], [], "x.jpg", 0), (20, [], ["b"], "", 1), (99, [], [], "", 2), (10, [], [], "", 3)],
        "item_id long, alt_title array<string>, aired array<string>, image_url string, row_ord long",
    )
    assert sorted(r.item_id for r in catalog.fetch_frontier(titles, details).collect()) == [30, 40, 50]
    merged = {r.item_id: r for r in catalog.catalog_merge(titles, details).collect()}
    assert merged[10].alt_title == [] and merged[10].image_url == ""
    assert merged[30].alt_title is None and 99 not in merged


def test_upsert(spark):
    old = spark.createDataFrame([("item", 10, [1.0]), ("item", 20, [2.0])], "kind string, id long, vector array<float>")
    new = spark.createDataFrame([("item", 20, [3.0])], "kind string, id long, vector array<float>")
    got = {r.id: r.vector for r in vs.upsert(old, new).collect()}
    assert got == {10: [1.0], 20: [3.0]}


def test_text_round_trip(spark):
    rows = [("item", "1", "0.1:1e-05:-2.5"), ("user", "1", ""), ("item", "2", "3.4028235e38:1.17549435E-38")]
    store = spark.createDataFrame(rows, "kind string, key string, value string")
    typed = vs.text_import(store)
    back = vs.text_import(vs.text_export(typed))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, back.collect()))


def test_page_fields():
    html = (
        "<div><span>Japanese:</span> アルファ </div>\n"
        "<div><span>Aired:</span> Apr 2009 <br> </div>\n"
        '<a href="/10/other"><img data-src="no.jpg"></a>\n'
        '<a href="/10/pics"><img data-src="a.jpg"><img data-src="b.jpg"></a>'
    )
    assert page_fields(html) == (["アルファ"], ["Apr 2009", ""], "a.jpg")
    assert page_fields("<p>nothing here") == ([], [], "")


MESSAGES = [
    ("clicks", 0, 0, '{"user_id":"1","item_id":"10","happened_at":60}'),
    ("clicks", 0, 1, '{"user_id":1,"item_id":20,"happened_at":30,"x":1}'),
    ("views", 0, 2, '{"user_id":1,"item_id":10,"happened_at":90}'),
    ("views", 0, 3, '{"user_id":"abc","item_id":10,"happened_at":90}'),
    ("views", 0, 4, '{"user_id":1,"happened_at":90}'),
    ("clicks", 0, 5, "{broken"),
    ("clicks", 0, 6, '{"user_id":" 7 ","item_id":7.5,"happened_at":90}'),
    ("clicks", 0, 7, '{"user_id":"7","item_id":"8","happened_at":"90"}'),
    ("clicks", 0, 8, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(t, p, o, None, v) for t, p, o, v in MESSAGES]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    return df.withColumn("ts", F.timestamp_seconds(F.col("offset") + 1000))


def test_union_recalls_frames(spark):
    schema = "query_id long, pos int, item_id long"
    a = spark.createDataFrame([(1, 1, 20), (1, 2, 10)], schema)
    b = spark.createDataFrame([(1, 1, 50), (1, 2, 20)], schema)
    c = spark.createDataFrame([(1, 1, 10), (1, 2, 30)], schema)
    got = recall.union_recalls([("user_embedding", a), ("popular", b), ("high_rated", c)]).orderBy("pos").collect()
    assert [(r.item_id, r.strategy) for r in got] == [
        (20, "user_embedding"), (10, "user_embedding"), (50, "popular"), (30, "high_rated")
    ]


def test_neighbour_cosines_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).tolist() for i in range(7)} | {7: [0.0] * 4}
    edges = [(0, 1), (0, 2), (1, 5), (3, 7), (2, 99)]
    items = spark.createDataFrame(list(vectors.items()), "id long, vector array<float>")
    got = neighbour_cosines(items, spark.createDataFrame(edges, "src long, dst long"), dim=4).first()
    cosine = lambda a, b: np.dot(vectors[a], vectors[b]) / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert (got.n_items, got.n_edges) == (7, 3)
    assert got.edge_cosine == pytest.approx(np.mean([cosine(a, b) for a, b in edges[:3]]), abs=1e-6)
    pairs = [cosine(a, b) for a in range(7) for b in range(a)]
    assert got.random_cosine == pytest.approx(np.mean(pairs), abs=1e-6)


def test_neighbour_cosines_without_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<float>")
    got = neighbour_cosines(none, spark.createDataFrame([(0, 1)], "src long, dst long"), dim=4).first()
    assert tuple(got) == (0, 0, None, None)


def test_neighbour_cosines_do_not_depend_on_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(12, 4))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, vector array<float>")
    edges = [(a, b) for a in range(12) for b in range(a + 1, 14) if (a + b) % 3]
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 5)
    monkeypatch.setattr(embeddings, "PAIRS_AT_ONCE", 2)
    got = neighbour_cosines(items, spark.createDataFrame(edges, "src long, dst long"), dim=4).first()
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    both = [(a, b) for a, b in edges if b < 12]
    assert got.n_edges == len(both)
    assert got.edge_cosine == pytest.approx(np.mean([unit[a] @ unit[b] for a, b in both]), abs=1e-6)


def test_nearest_vectors_are_found_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lsh, "VECTORS_PER_BLOCK", 70)
    monkeypatch.setattr(lsh, "SCORES_AT_ONCE", 200)
    vecs = np.random.default_rng(5).integers(-3, 4, size=(300, 8)).astype(np.float32)
    vecs[:, 0] += 0.5
    vecs[200:240] = vecs[7]  # copies, so that equal scores are common
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, vector array<float>")
    got = lsh.cosine_top_k(rows.withColumnRenamed("id", "qid"), rows.withColumnRenamed("id", "nid"), 3).collect()
    unit = vecs / np.linalg.norm(vecs.astype(float), axis=1, keepdims=True)
    want = -np.sort(-(unit @ unit.T), axis=1)[:, :3]
    assert len(got) == 900
    assert all(r.cosine == pytest.approx(want[r.qid, r.pos - 1], abs=1e-9) for r in got)
    assert all(r.cosine == pytest.approx(unit[r.qid] @ unit[r.nid], abs=1e-9) for r in got)


def test_nearest_codes_are_found_part_by_part(monkeypatch):
    monkeypatch.setattr(lsh, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(lsh, "CODES_AT_ONCE", 9)
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**32, (200, 8))
    codes[50:90] = codes[3]  # copies, so that equal distances are common
    ids = rng.permutation(200)
    index = pa.table({"nid": ids, "n_value": pa.array(codes.tolist())})
    asked = pa.table({"qid": np.arange(200), "q_value": pa.array(codes.tolist())})
    for k in (1, 12, 300):
        got = lsh._cell(k, lsh._words64, lsh._products, pa.int32(), lsh._by_parts)(asked, index).to_pylist()
        far = np.bitwise_count(codes[:, None] ^ codes[None]).sum(axis=2)
        want = [(q, p, *pair) for q in range(200) for p, pair in enumerate(sorted(zip(far[q].tolist(), ids.tolist()))[:k], 1)]
        assert sorted((r["qid"], r["pos"], r["score"], r["nid"]) for r in got) == want


def test_pairs_of_liked_titles_are_not_shuffled(spark, rates):
    steps = graph.transition_probs(graph.cooccurrence_edges(rates, chunk=1))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(src#" in plan
    assert not re.search(r"hashpartitioning\(src#\w+, \w+#", plan)
    assert {(r.src, r.dst): r.prob for r in steps.collect()} == {
        (10, 20): 0.75, (10, 30): 0.25, (20, 10): 0.75, (20, 30): 0.25, (30, 10): 0.5, (30, 20): 0.5,
    }


def test_runs_hold_all_edges_of_titles_that_span_batches(spark, monkeypatch):
    monkeypatch.setattr(graph, "RUN_EDGES", 4)
    monkeypatch.setattr(graph, "PAIRS_AT_ONCE", 30)
    liked = [(u, i, 9) for u in range(30) for i in range(-5, 25) if (u * i) % 4 < 2] * 2 + [(3, None, 9)]
    rates = spark.createDataFrame(liked, "user_id long, item_id long, rating int")
    # as tasks run it: the lists of likes come in many small batches
    near = graph._liked_lists(rates.where("item_id is not null"), 7, 5).orderBy("src").toArrow()
    runs = pa.Table.from_batches(graph._run_maker(graph._pairs)(iter(near.to_batches(max_chunksize=3)))).to_pylist()
    got = [(r["src"], d, w) for r in runs for d, w in zip(r["dsts"], r["weights"])]
    assert got == sorted(map(tuple, graph.cooccurrence_edges(rates).collect()))
    assert max(len(r["dsts"]) for r in runs) == 4
    for src in {r["src"] for r in runs}:
        mine = [r for r in runs if r["src"] == src]
        assert [r["lo"] for r in mine] == [0, *(r["hi"] for r in mine[:-1])]
        assert {r["degree"] for r in mine} == {mine[-1]["hi"]} == {sum(w for s, _, w in got if s == src)}


def test_walks_read_no_row_per_edge(spark, rates):
    """The walks' input has a row per run of edges, so that it stays small."""
    runs = graph.cooccurrence_runs(rates)
    assert runs.count() == 3
    assert sorted(map(tuple, graph.run_transitions(runs).collect())) == sorted(
        map(tuple, graph.transition_probs(graph.cooccurrence_edges(rates)).collect())
    )


def test_a_full_block_of_vectors_is_searched_in_little_memory():
    vecs = np.random.default_rng(1).normal(size=(lsh.VECTORS_PER_BLOCK, 128)).astype(np.float32)
    lists = pa.ListArray.from_arrays(np.arange(0, vecs.size + 1, 128, dtype=np.int32), vecs.reshape(-1))
    index = pa.table({"nid": np.arange(len(vecs)), "n_value": lists})
    asked = pa.table({"qid": np.arange(50), "q_value": lists[:50]})
    search = lsh._cell(20, lsh._unit_rows, lsh._opposite_cosine, pa.float64())
    tracemalloc.start()
    try:
        found = search(asked, index)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 1000
    assert peak < 110_000_000
