"""Co-occurrence graph and weighted random walks (DeepWalk; Perozzi et al., 2014).

Edges: every pair of titles liked by the same user, weighted by
``sum_u c_u(a) * c_u(b)`` where ``c_u`` counts the user's liked rows of a
title. Likes are first counted per (user, title). Each liked title is then sent
the list of all titles that its user likes, and its edges are summed where
these lists meet; so pairs are only formed within a task and never shuffled. A
user with many distinct likes has several lists of about ``chunk`` titles.

Walks: each step is an equi-join of the walk states with the edges, done in
parallel for all walks. An edge owns the integer interval of its weight in
the running sum of its source's edges (ordered by destination); a draw
``h(...) mod degree`` picks the edge whose interval holds it. For this the
edges are kept as *runs*: up to ``RUN_EDGES`` edges of a title that follow each
other, as lists, with the interval that they own together. So a step reads a
few bytes per edge, and looks into the lists of drawn runs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.hashing import DEFAULT_SEED, seeded_hash
from marquee.functions.ordering import exclusive_prefix_sum
from marquee.operators import ratings
from marquee.session import cut_lineage, materialize, ship_package

WALKS = 25_000
WALK_LENGTH = 10
# distinct liked titles per list of one user
PAIR_CHUNK = 2048
# steps between lineage cuts of the walk state
CHECKPOINT_EVERY = 1
# up to this many walks the walk state is broadcast to the edge table's
# partitions; beyond it the state is shuffled to them instead
BROADCAST_WALKS = 200_000
# edges per run, and pairs that a task gathers before it sums them
RUN_EDGES, PAIRS_AT_ONCE = 256, 2_000_000


def _liked_lists(ratings_df: DataFrame, above: int, chunk: int) -> DataFrame:
    """``src, c, dsts, cs``: each liked title with the lists of what its users like."""
    counts = ratings.liked(ratings_df, above).groupBy("user_id", "item_id").agg(F.count("*").alias("c"))
    parts = F.ceil(F.count("*").over(Window.partitionBy("user_id")) / F.lit(chunk))
    lists = counts.withColumn("part", F.pmod(F.xxhash64("item_id"), parts)).groupBy("user_id", "part").agg(
        F.collect_list(F.struct("item_id", "c")).alias("_l")
    ).select("user_id", F.col("_l.item_id").alias("dsts"), F.col("_l.c").alias("cs"))
    # a title's lists meet in one place, where its edges are summed without another shuffle
    return counts.join(lists, "user_id").select(F.col("item_id").alias("src"), "c", "dsts", "cs").repartition("src")


def cooccurrence_edges(ratings_df: DataFrame, above: int = ratings.LIKE_ABOVE, chunk: int = PAIR_CHUNK) -> DataFrame:
    """``src, dst, weight`` in both directions, without self-loops."""
    near = _liked_lists(ratings_df, above, chunk)
    pairs = near.select("src", "c", F.explode(F.arrays_zip("dsts", "cs")).alias("o")).where("src != o.dsts")
    return pairs.groupBy("src", F.col("o.dsts").alias("dst")).agg(F.sum(F.col("c") * F.col("o.cs")).cast("long").alias("weight"))


def action_edges(events: DataFrame) -> DataFrame:
    """``src, dst, weight``: how often users went from one title to another.

    A user's events, of all topics together, follow each other by
    ``happened_at, topic, partition, offset``; two in a row on the same title
    are no step. The graph is directed, and titles that only end histories
    have no outgoing edge.
    """
    history = Window.partitionBy("user_id").orderBy("happened_at", "topic", "partition", "offset")
    steps = events.select(F.col("item_id").alias("src"), F.lead("item_id").over(history).alias("dst"))
    return steps.where("src != dst").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def entrance_probs(edges: DataFrame) -> DataFrame:
    """``item_id, degree, prob``: weighted degree over the total weight."""
    deg = edges.groupBy("src").agg(F.sum("weight").cast("long").alias("degree"))
    total = edges.agg(F.sum("weight").alias("_total"))
    # one row of totals, attached by broadcast
    out = deg.crossJoin(F.broadcast(total))
    return out.select(F.col("src").alias("item_id"), "degree", (F.col("degree") / F.col("_total")).alias("prob"))


def transition_probs(edges: DataFrame) -> DataFrame:
    """``src, dst, weight, prob``: weight over the source's total weight."""
    degree = F.sum("weight").over(Window.partitionBy("src"))
    return edges.select("src", "dst", "weight", (F.col("weight") / degree).alias("prob"))


def _pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, destination and weight of the pairs that ``rows`` hold in lists."""
    sizes = pc.list_value_length(rows["dsts"]).to_numpy(zero_copy_only=False)
    src = np.repeat(rows["src"].to_numpy(), sizes)
    dst = rows["dsts"].flatten().to_numpy()
    weight = np.repeat(rows["c"].to_numpy(), sizes) * rows["cs"].flatten().to_numpy()
    other = src != dst
    return src[other], dst[other], weight[other]


def _edges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(rows[name].to_numpy() for name in ("src", "dst", "weight"))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it, the first row included."""
    new = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], new]))


def _as_runs(src: np.ndarray, dst: np.ndarray, weight: np.ndarray) -> pa.Table:
    """Runs of whole titles' edges, which are ordered by ``src, dst``."""
    titles = _changes(src)
    fans = np.diff(titles, append=len(src))
    runs = np.flatnonzero((np.arange(len(src)) - np.repeat(titles, fans)) % RUN_EDGES == 0)
    before = np.cumsum(weight) - weight
    lo = (before - np.repeat(before[titles], fans))[runs]
    degree = np.repeat(np.add.reduceat(weight, titles), fans)[runs]
    ends = np.append(runs, len(src)).astype(np.int32)
    return pa.table({
        "src": src[runs], "degree": degree, "lo": lo, "hi": lo + np.add.reduceat(weight, runs),
        "dsts": pa.ListArray.from_arrays(ends, dst), "weights": pa.ListArray.from_arrays(ends, weight),
    })


def _run_maker(pairs_of):
    """Sum the pairs of rows that come ordered by ``src``, a bounded number at a time."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            src, dst, weight = (np.concatenate(part) for part in zip(*held))
            order = np.lexsort((dst, src))
            src, dst, weight = src[order], dst[order], weight[order]
            first = _changes(src, dst)
            return src[first], dst[first], np.add.reduceat(weight, first)

        for batch in batches:
            part = pairs_of(batch)
            if not len(part[0]):
                continue
            held.append(part)
            waiting += len(part[0])
            if waiting >= PAIRS_AT_ONCE:
                edges = summed()
                # the last title may go on in the next batch
                whole = int(np.searchsorted(edges[0], edges[0][-1]))
                held, waiting = [tuple(column[whole:].copy() for column in edges)], 0
                if whole:
                    yield from _as_runs(*(column[:whole] for column in edges)).to_batches(max_chunksize=2000)
        if held:
            yield from _as_runs(*summed()).to_batches(max_chunksize=2000)

    return work


def _runs(rows: DataFrame, pairs_of) -> DataFrame:
    ship_package(rows.sparkSession)
    return rows.sortWithinPartitions("src").mapInArrow(
        _run_maker(pairs_of), "src long, degree long, lo long, hi long, dsts array<long>, weights array<long>"
    )


def edge_runs(edges: DataFrame) -> DataFrame:
    """The edges ``src, dst, weight`` as runs.

    ``dsts`` and ``weights`` list a run's edges; it owns ``[lo, hi)`` of the
    running sum over the edges of ``src``, whose total is ``degree``.
    """
    edges = edges.select("src", "dst", F.col("weight").cast("long").alias("weight"))
    return _runs(edges.where("src is not null and dst is not null").repartition("src"), _edges)


def cooccurrence_runs(ratings_df: DataFrame, above: int = ratings.LIKE_ABOVE, chunk: int = PAIR_CHUNK) -> DataFrame:
    """The edges of ``cooccurrence_edges`` as runs, without a row per pair."""
    return _runs(_liked_lists(ratings_df.where("item_id is not null"), above, chunk), _pairs)


def run_transitions(runs: DataFrame) -> DataFrame:
    """What ``transition_probs`` returns, from runs."""
    edges = runs.select("src", "degree", F.inline(F.arrays_zip("dsts", "weights")).alias("dst", "weight"))
    return edges.select("src", "dst", "weight", (F.col("weight") / F.col("degree")).alias("prob"))


def run_entrances(runs: DataFrame) -> DataFrame:
    """What ``entrance_probs`` returns, from runs."""
    return entrance_probs(runs.where("lo = 0").select("src", F.col("degree").alias("weight")))


def _bucketed(df: DataFrame, lo: str, hi: str, width: str) -> DataFrame:
    """Explode each interval [lo, hi) into the width-``width`` buckets it touches."""
    first = F.expr(f"{lo} div {width}")
    last = F.expr(f"({hi} - 1) div {width}")
    return df.withColumn("xb", F.explode(F.sequence(first, last)))


def _entries(runs: DataFrame) -> DataFrame:
    """Each title's interval of its degree in the running sum over ids, in buckets."""
    nodes = materialize(runs.where("lo = 0").select(F.col("src").alias("item_id"), "degree"), "walk-nodes")
    starts = exclusive_prefix_sum(nodes, "item_id", F.col("degree"), out="lo")
    starts = starts.withColumn("hi", F.col("lo") + F.col("degree"))
    stats = nodes.agg(
        F.sum("degree").alias("total"),
        F.greatest(F.lit(1), F.ceil(F.sum("degree") / F.count("*"))).cast("long").alias("w0"),
    )
    # one row of totals, attached by broadcast
    starts = starts.crossJoin(F.broadcast(stats))
    return _bucketed(starts, "lo", "hi", "w0").select("xb", "lo", "hi", "item_id", "total", "w0")


def _enter(walks: DataFrame, first: DataFrame, step: int, seed: int) -> DataFrame:
    """Draw a title by its degree for each walk and append it to the path."""
    stats = first.select("total", "w0").limit(1)
    x = F.pmod(seeded_hash(F.lit("entry"), F.col("walk_id"), F.lit(step), seed=seed), F.col("total"))
    # one row of totals, attached by broadcast
    drawn = walks.select("walk_id", "path").crossJoin(F.broadcast(stats)).withColumn("x", x)
    drawn = drawn.withColumn("xb", F.expr("x div w0")).join(first.drop("total", "w0"), "xb")
    return drawn.where("x >= lo AND x < hi").select("walk_id", F.concat("path", F.array("item_id")).alias("path"))


# the edge of a run whose interval holds x: weights are taken off until nothing is left
_DRAWN = """aggregate(
    arrays_zip(dsts, weights), struct(x - lo as rest, 0L as dst),
    (a, e) -> struct(a.rest - e.weights as rest, if(a.rest >= 0, e.dsts, a.dst) as dst), a -> a.dst
)"""


def walk_runs(
    runs: DataFrame,
    count: int = WALKS,
    length: int = WALK_LENGTH,
    seed: int = DEFAULT_SEED,
    restart: bool = False,
) -> DataFrame:
    """``walk_paths`` over edges in runs, which are read once per step: save them first."""
    first = materialize(_entries(runs), "walk-first")
    walks = runs.sparkSession.range(count).select(
        F.col("id").alias("walk_id"), F.array().cast("array<bigint>").alias("path")
    )
    state = _enter(walks, first, 0, seed)
    for step in range(1, length):
        draw = seeded_hash(F.lit("step"), F.col("walk_id"), F.lit(step), seed=seed)
        moving = state.select("walk_id", "path", F.element_at("path", -1).alias("src"), draw.alias("draw"))
        side = F.broadcast(moving) if count <= BROADCAST_WALKS else moving
        met = runs.join(side, "src").withColumn("x", F.pmod("draw", "degree")).where("x >= lo AND x < hi")
        moved = met.select("walk_id", F.concat("path", F.array(F.expr(_DRAWN))).alias("path"))
        if restart:
            stuck = moving.join(first.select(F.col("item_id").alias("src")), "src", "left_anti")
            moved = moved.unionByName(_enter(stuck, first, step, seed))
        # after the last step too, or a filter on the paths would draw an edge from every run of a title
        state = cut_lineage(moved) if step % CHECKPOINT_EVERY == 0 else moved
    return state.select("walk_id", "path")


def walk_paths(
    transitions: DataFrame,
    count: int = WALKS,
    length: int = WALK_LENGTH,
    seed: int = DEFAULT_SEED,
    restart: bool = False,
) -> DataFrame:
    """``walk_id, path``: ``count`` walks of ``length`` titles each.

    ``transitions`` needs ``src, dst, weight``.

    Step 0 picks the title whose degree interval holds ``h('entry', w, 0) mod
    total``; step s picks the edge whose weight interval holds ``h('step', w,
    s) mod degree``. No edges means no walks. In a directed graph a walk can
    come to a title that has no edge to follow: with ``restart`` it goes on
    from a new entrance draw ``h('entry', w, s)``, otherwise it is left out.
    """
    return walk_runs(materialize(edge_runs(transitions), "edge-runs"), count, length, seed, restart)


def explode_walks(paths: DataFrame) -> DataFrame:
    """``walk_id, step, item_id``: one row per step of each walk."""
    rows = paths.select("walk_id", F.posexplode("path").alias("step", "item_id"))
    return rows.select("walk_id", F.col("step").cast("int"), "item_id")


def walk_corpus(paths: DataFrame) -> DataFrame:
    """``walk_id, item_ids``: each walk as a list of id strings."""
    return paths.select("walk_id", F.col("path").cast("array<string>").alias("item_ids"))


def visit_frequency(paths: DataFrame, entrances: DataFrame) -> DataFrame:
    """``item_id, prob, share``: entrance probability against share of visits."""
    visits = explode_walks(paths).groupBy("item_id").agg(F.count("*").alias("_v"))
    total = visits.agg(F.sum("_v").alias("_all"))
    # one row holding the visit total, attached by broadcast
    out = entrances.join(visits, "item_id", "left").crossJoin(F.broadcast(total))
    share = F.coalesce(F.col("_v") / F.col("_all"), F.lit(0.0))
    return out.select("item_id", "prob", share.alias("share"))
