"""Job-level behaviour: saved models, versioned stores, training quality,
the crawl's detail history."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog, graph, skipgram
from marquee.plans import vectors
from marquee.sources import vector_store as vs


def test_store_versions_keep_previous_readable(spark):
    root = tempfile.mkdtemp(prefix="store-")
    a = spark.createDataFrame([("item", 1, [1.0])], "kind string, id long, vector array<float>")
    vs.save_version(a, root)
    first = vs.read_current(spark, root).collect()
    b = spark.createDataFrame([("item", 2, [2.0])], "kind string, id long, vector array<float>")
    vs.save_version(vs.upsert(vs.read_current(spark, root), b), root)
    assert sorted(r.id for r in vs.read_current(spark, root).collect()) == [1, 2]
    assert [r.id for r in first] == [1]


def test_planted_clusters_separate(spark):
    # 4 groups of 10 titles; 200 users who each like 5 titles of one group
    rows = []
    for u in range(200):
        g = u % 4
        for k in range(5):
            rows.append((u, g * 10 + (u * 7 + k * 3) % 10, 9))
    rates = spark.createDataFrame(rows, "user_id long, item_id long, rating int")
    edges = graph.cooccurrence_edges(rates)
    paths = graph.walk_paths(graph.transition_probs(edges), count=2000)
    walked = paths.select(F.explode(F.transform("path", lambda x: F.floor(x / 10))).alias("g"), "walk_id")
    assert walked.groupBy("walk_id").agg(F.countDistinct("g").alias("n")).where("n > 1").count() == 0
    vecs = skipgram.train(*skipgram.context_pairs(paths), dim=16, epochs=5).toPandas()
    mat = np.stack(vecs.vector.map(np.asarray))
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = unit @ unit.T
    group = (vecs.item_id.to_numpy() // 10)
    same = group[:, None] == group[None, :]
    off = ~np.eye(len(group), dtype=bool)
    assert sims[same & off].mean() > sims[~same].mean()


def test_enrich_prefers_latest_page(spark):
    titles = spark.createDataFrame(
        [(1, "A", None, None, "1", None, None, 0), (2, "B", None, None, "1", None, None, 1), (3, "C", None, None, "1", None, None, 2)],
        "item_id long, name string, genre string, type string, episodes string, rating double, members long, row_ord long",
    )
    details = spark.createDataFrame(
        [(1, ["old"], [], "", 0), (2, ["kept"], [], "x", 1)],
        "item_id long, alt_title array<string>, aired array<string>, image_url string, row_ord long",
    )
    page = '<div><span>Japanese:</span> {} </div>'
    pages = spark.createDataFrame(
        [
            (1, "u", "2026-01-02 00:00:00", 200, page.format("new")),
            (1, "u", "2026-01-01 00:00:00", 200, page.format("older")),
            (2, "u", "2026-01-03 00:00:00", 404, page.format("error page")),
            (3, "u", "2026-01-01 00:00:00", 200, "<p>nothing"),
        ],
        "item_id long, url string, fetched_at string, status int, html string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.item_id: r for r in catalog.enrich(titles, details, pages).collect()}
    assert got[1].alt_title == ["new"]
    assert got[2].alt_title == ["kept"]
    assert got[3].alt_title == [] and got[3].image_url == ""


@pytest.mark.parametrize("job", [
    vectors.recommend_for_users, vectors.similar_title_details, vectors.user_embeddings,
    vectors.embedding_lookup,
])
def test_jobs_run_on_odd_rows(spark, odd, job):
    assert job(spark, odd).count() >= 0
