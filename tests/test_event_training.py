"""Vectors learned from users' event order. All events are made up for the tests."""

import random
import tempfile

import numpy as np
import pytest

from marquee.operators import skipgram
from marquee.sources import vector_store as vs

COLUMNS = "topic string, partition int, offset long, user_id long, item_id long, happened_at long"


def events(spark, users, seed):
    """Users who each open titles of one group of ten, in random order."""
    rng = random.Random(seed)
    return spark.createDataFrame([
        ("clicks", 0, 100 * u + k, u, 10 * (u % 4) + rng.randrange(10), k) for u in users for k in range(30)
    ], COLUMNS)


def cosines(rows):
    ids = np.array([r.id for r in rows])
    vectors = np.array([r.vector for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near, other = ids[:, None] // 10 == ids // 10, ids[:, None] != ids
    products = vectors @ vectors.T
    return products[near & other].mean(), products[~near].mean()


@pytest.mark.parametrize("block_titles", [100_000, 15])
def test_blocks_learn_what_one_task_learns(spark, monkeypatch, block_titles):
    monkeypatch.setattr(skipgram, "BLOCK_TITLES", block_titles)
    rng = random.Random(3)
    paths = [([10 * (w % 4) + rng.randrange(10) for _ in range(10)],) for w in range(800)]
    titles, pairs = skipgram.context_pairs(spark.createDataFrame(paths, "path array<long>"))
    got = skipgram.train(titles, pairs).withColumnRenamed("item_id", "id").collect()
    assert len(got) == 40
    linked, unlinked = cosines(got)
    assert linked > unlinked + 0.3


def test_pairs_are_those_within_the_window(spark):
    paths = [[1, 2, 1, 3, 4, 5, 6, 7], [1, 2], [9]]
    titles, pairs = skipgram.context_pairs(spark.createDataFrame([(p,) for p in paths], "path array<long>"), window=2, min_count=2)
    assert {(r.id, r.visits) for r in titles.collect()} == {(1, 3), (2, 2)}
    assert {(r.src, r.dst, r.n) for r in pairs.collect()} == {(1, 1, 2), (1, 2, 3), (2, 1, 3)}
