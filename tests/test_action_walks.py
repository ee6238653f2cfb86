"""Walks over users' event order against a plain-Python walker. All events
are made up for the tests."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.functions.hashing import seeded_hash_value as h
from marquee.operators import graph


def python_edges(events):
    histories = defaultdict(list)
    for topic, partition, offset, user, item, at in events:
        histories[user].append((at, topic, partition, offset, item))
    steps = Counter()
    for history in histories.values():
        items = [e[-1] for e in sorted(history)]
        steps.update((a, b) for a, b in zip(items, items[1:]) if a != b)
    return steps


def python_walks(edges, count, length):
    out = defaultdict(list)
    for (src, dst), weight in sorted(edges.items()):
        out[src].append((dst, weight))

    def pick(options, x):
        for name, weight in options:
            if x < weight:
                return name
            x -= weight

    degrees = [(src, sum(w for _, w in options)) for src, options in sorted(out.items())]
    total = sum(d for _, d in degrees)
    for walk in range(count):
        at = None
        for step in range(length):
            if at in out:
                at = pick(out[at], h("step", walk, step) % dict(degrees)[at])
            else:
                at = pick(degrees, h("entry", walk, step) % total)
            yield walk, step, at


def test_walks_restart_where_no_title_follows(spark):
    rng = random.Random(11)
    events = [
        (rng.choice(["clicks", "views"]), rng.randrange(2), offset, rng.randrange(40), rng.randrange(150), rng.randrange(40))
        for offset in range(220)
    ]
    df = spark.createDataFrame(
        events, "topic string, partition int, offset long, user_id long, item_id long, happened_at long"
    ).withColumn("happened_at", F.timestamp_seconds("happened_at"))
    edges = graph.action_edges(df)
    want = python_edges(events)
    assert {(r.src, r.dst): r.weight for r in edges.collect()} == want
    assert {b for _, b in want} - {a for a, _ in want}, "the graph needs dead ends"
    got = graph.explode_walks(graph.walk_paths(edges, count=300, length=6, restart=True))
    assert sorted(map(tuple, got.collect())) == list(python_walks(want, 300, 6))


def test_no_events_give_no_walks(spark):
    empty = spark.createDataFrame([], "topic string, partition int, offset long, user_id long, item_id long, happened_at timestamp")
    assert graph.walk_paths(graph.action_edges(empty), restart=True).count() == 0
