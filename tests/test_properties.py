"""Checks against brute-force computations and restart behaviour."""

import hashlib
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import graph, lsh
from marquee.plans import vectors
from marquee.sources import tables


def h(*parts, seed=42):
    text = ":".join([str(seed), *map(str, parts)])
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16)


def brute_walks(edges, count, length):
    out = {}
    adj = {}
    for s, d, w in sorted(edges):
        adj.setdefault(s, []).append((d, w))
    nodes = sorted(adj)
    degree = {n: sum(w for _, w in adj[n]) for n in nodes}
    total = sum(degree.values())
    for walk in range(count):
        x = h("entry", walk, 0) % total
        acc = 0
        for n in nodes:
            if acc <= x < acc + degree[n]:
                cur = n
                break
            acc += degree[n]
        path = [cur]
        for step in range(1, length):
            x = h("step", walk, step) % degree[cur]
            acc = 0
            for d, w in adj[cur]:
                if acc <= x < acc + w:
                    cur = d
                    break
                acc += w
            path.append(cur)
        out[walk] = path
    return out


def test_walks_match_brute_force(spark, sf001):
    edges = graph.cooccurrence_edges(tables.ratings(spark, sf001))
    rows = [(r.src, r.dst, r.weight) for r in edges.collect()]
    paths = graph.walk_paths(graph.transition_probs(edges), count=300)
    got = {r.walk_id: list(r.path) for r in paths.collect()}
    assert got == brute_walks(rows, 300, 10)


def _numpy_codes(mat):
    planes = np.array([[1.0 if h("lsh", b, d) % 2 == 0 else -1.0 for d in range(mat.shape[1])] for b in range(256)])
    bits = (mat @ planes.T >= 0).astype(np.uint8)
    return bits


def test_code_search_matches_brute_force(spark, sf001):
    items = vectors.vs.item_vectors(vectors._store(spark, sf001)).toPandas().sort_values("id")
    ids = items["id"].to_numpy()
    mat = np.stack(items["vector"].map(lambda v: np.asarray(v, dtype=np.float64)))
    bits = _numpy_codes(mat)
    dist = (bits[:, None, :] != bits[None, :, :]).sum(axis=2)
    got = vectors.item_neighbour_table(spark, sf001).toPandas()
    for i, qid in enumerate(ids):
        order = np.lexsort((ids, dist[i]))[:20]
        mine = got[got.item_id == qid].sort_values("pos")
        assert list(mine.neighbour_id) == list(ids[order])
        assert list(mine.distance) == list(dist[i][order])


def test_cosine_matches_brute_force(spark, sf001):
    items = vectors._unit_items(spark, sf001).toPandas().sort_values("id")
    ids = items["id"].to_numpy()
    mat = np.stack(items["vector"].map(lambda v: np.asarray(v, dtype=np.float64)))
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = unit @ unit.T
    got = vectors.exact_cosine_neighbours(spark, sf001).toPandas()
    for i, qid in enumerate(ids[:50]):
        order = np.lexsort((ids, -sims[i]))[:20]
        mine = got[got.item_id == qid].sort_values("pos")
        assert list(mine.neighbour_id) == list(ids[order])


def test_signature_words(spark):
    df = spark.createDataFrame([(1, [0.0] * 128)], "id long, vector array<float>")
    sig = lsh.signatures(df).first().sig
    assert sig == [2**32 - 1] * 8


def _split_log(spark, folder, out, parts):
    msgs = tables.action_messages(spark, folder).withColumn("_p", F.pmod(F.col("offset"), F.lit(parts)))
    for p in range(parts):
        msgs.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{out}/part={p}")
    return [f"{out}/part={p}" for p in range(parts)]


def test_user_recall_matches_brute_force(spark, sf001):
    store = vectors._store(spark, sf001)
    items = vectors.vs.item_vectors(store).toPandas().sort_values("id")
    ids = items["id"].to_numpy()
    ibits = _numpy_codes(np.stack(items["vector"].map(lambda v: np.asarray(v, dtype=np.float64))))
    users = {r.id: np.asarray(r.vector, dtype=np.float64) for r in vectors.vs.user_vectors(store).collect()}
    got = vectors.recall_user_embedding(spark, sf001).toPandas()
    req = tables.rec_requests(spark, sf001, "recommend").toPandas()
    checked = 0
    for _, r in req.iterrows():
        mine = got[got.query_id == r.query_id].sort_values("pos")
        if r.user_id != r.user_id or r.user_id not in users:
            assert mine.empty
            continue
        ub = _numpy_codes(users[r.user_id][None, :])[0]
        dist = (ibits != ub).sum(axis=1)
        order = np.lexsort((ids, dist))[:20]
        assert list(mine.item_id) == list(ids[order])
        checked += 1
    assert checked > 0
