"""Skip-gram vectors of titles, with the vectors spread over the cluster.

Each title has two vectors: its own and the one it has as a neighbour of
others (skip-gram with negative sampling; Mikolov et al., 2013). Titles are
dealt into blocks. In every round each block of own vectors meets one block of
neighbour vectors in a task, together with the pairs between the two, and
after as many rounds as there are blocks every pair has been seen once; so
tasks never change the same vector at the same time (the block schedule of
PyTorch-BigGraph; Lerer et al., 2019). Neither the vectors nor the vocabulary
pass through one place.

Training can go on from earlier vectors: a title then starts from where it
was, and stays comparable with vectors that are not trained again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage, scratch_path, ship_package
from marquee.sources.vector_store import VECTOR_DIM

WINDOW = 5
EPOCHS = 10
MIN_COUNT = 5
RATE = 0.1
BLOCK_TITLES = 100_000
BUCKET_PAIRS = 5_000_000

#: pairs per step, and noise titles shared by the pairs of a step; together
#: they weigh as much as NOISE_WEIGHT noise titles per pair. A weight above one
#: gives all vectors a common direction, which hides their differences.
BATCH, NOISE_TITLES, NOISE_WEIGHT = 2048, 128, 1.0

_STATE = "own boolean, id long, block int, visits double, vector array<float>, energy float"


def context_pairs(paths: DataFrame, window: int = WINDOW, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Titles visited at least ``min_count`` times (``id, visits``), and how
    often two of them stand within ``window`` steps (``src, dst, n``).

    ``paths`` has the array ``path`` of title ids. A walk that comes back to a
    title pairs it with itself, which draws titles visited in turn together.
    """
    steps = paths.select("path", F.posexplode("path").alias("at", "src"))
    titles = steps.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("visits")).where(F.col("visits") >= min_count)
    around = F.expr(
        f"concat(slice(path, greatest(at - {window}, 0) + 1, least(at, {window})), slice(path, at + 2, {window}))"
    )
    pairs = steps.select("src", F.explode(around).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("n"))
    known = titles.select("id")
    return titles, pairs.join(known.withColumnRenamed("id", "src"), "src", "left_semi").join(
        known.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def _add_rows(vectors: np.ndarray, energy: np.ndarray, rows: np.ndarray, change: np.ndarray, rate: float) -> None:
    """Take a gradient step (Adagrad, one scale per row); ``rows`` may repeat."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    change = np.add.reduceat(change[order], first, axis=0)
    rows = rows[first]
    energy[rows] += np.square(change).mean(axis=1)
    vectors[rows] -= rate * change / np.sqrt(energy[rows] + 1e-10)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(titles: pa.Table, pairs: pa.Table, passes: int, rate: float, seed: int, dim: int) -> pa.Table:
    """Train one block of own vectors against one block of neighbour vectors."""
    titles = titles.sort_by([("own", "descending"), ("id", "ascending")])
    ids = titles["id"].to_numpy()
    vectors = titles["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim).copy()
    energy = titles["energy"].to_numpy().copy()
    split = int(np.count_nonzero(titles["own"].to_numpy()))
    own, other = vectors[:split], vectors[split:]
    if pairs.num_rows and split < len(ids):
        pairs = pairs.sort_by([("src", "ascending"), ("dst", "ascending")])
        src = np.searchsorted(ids[:split], pairs["src"].to_numpy())
        dst = np.searchsorted(ids[split:], pairs["dst"].to_numpy())
        weight = pairs["n"].to_numpy().astype(np.float32)
        noise = np.cumsum(titles["visits"].to_numpy()[split:] ** 0.75)
        rng = np.random.default_rng([seed, *map(int, ids[:1] % 2**32)])
        first = np.flatnonzero(np.diff(src, prepend=-1))
        sizes = np.diff(first, append=len(src))
        for _ in range(passes):
            # all pairs of a title stand together, so it meets the noise once a step
            turn = rng.permutation(len(first))
            order = np.repeat(first[turn] - (np.cumsum(sizes[turn]) - sizes[turn]), sizes[turn]) + np.arange(len(src))
            for chosen in np.array_split(order, -(-len(order) // BATCH)):
                a, b, w = src[chosen], dst[chosen], weight[chosen]
                starts = np.flatnonzero(np.diff(a, prepend=-1))
                far = np.searchsorted(noise, rng.random(NOISE_TITLES) * noise[-1], side="right").clip(max=len(noise) - 1)
                mine, near, rest = own[a], other[b], other[far]
                pull = ((_sigmoid(np.einsum("ij,ij->i", mine, near)) - 1) * w)[:, None]
                titled = own[a[starts]]
                push = _sigmoid(titled @ rest.T) * (np.add.reduceat(w, starts) * np.float32(NOISE_WEIGHT / NOISE_TITLES))[:, None]
                _add_rows(own, energy[:split], a[starts], np.add.reduceat(pull * near, starts, axis=0) + push @ rest, rate)
                _add_rows(
                    other, energy[split:], np.concatenate([b, far]), np.concatenate([pull * mine, push.T @ titled]), rate
                )
    rows = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, dim, dtype=np.int32), pa.array(vectors.reshape(-1)))
    return titles.set_column(4, "vector", rows).set_column(5, "energy", pa.array(energy))


def _trainer(passes: int, rate: float, seed: int, dim: int):
    def work(titles: pa.Table, pairs: pa.Table) -> pa.Table:
        return _train(titles.drop_columns("key"), pairs, passes, rate, seed, dim)

    return work


def train(
    titles: DataFrame, pairs: DataFrame, start: DataFrame | None = None, dim: int = VECTOR_DIM,
    epochs: int = EPOCHS, rate: float = RATE, seed: int = 42,
) -> DataFrame:
    """``item_id, vector`` for every title of ``titles``.

    ``titles`` and ``pairs`` are what ``context_pairs`` returns; ``start`` has
    ``id, vector`` of earlier vectors to go on from. Titles without one start
    from small values drawn from their id, so the result doesn't depend on how
    the rows are partitioned.
    """
    spark = titles.sparkSession
    ship_package(spark)
    titles, pairs = cut_lineage(titles), cut_lineage(pairs)
    blocks = max(1, math.ceil(titles.count() / BLOCK_TITLES), math.ceil(math.sqrt(pairs.count() / BUCKET_PAIRS)))
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    # the pairs of a round lie in a folder of their own, and a round reads no other
    path = scratch_path(spark, "title-pairs")
    pairs.withColumn("key", block("src")).withColumn("round", F.pmod(block("dst") - F.col("key"), F.lit(blocks))).write.partitionBy(
        "round").parquet(path)
    pairs = spark.read.schema("src long, dst long, n long, key int, round int").parquet(path)
    small = F.transform(
        F.sequence(F.lit(1), F.lit(dim)),
        lambda d: ((F.pmod(F.xxhash64(F.lit(seed), "id", d), F.lit(1 << 20)) / (1 << 20) - 0.5) / dim).cast("float"),
    )
    rows = titles.select("id", block("id").alias("block"), F.col("visits").cast("double").alias("visits"))
    own = rows.withColumn("vector", small)
    if start is not None:
        known = start.where(F.size("vector") == dim).select("id", F.col("vector").cast("array<float>").alias("known"))
        own = rows.join(known, "id", "left").withColumn("vector", F.coalesce("known", small)).drop("known")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    columns = ["own", "id", "block", "visits", "vector", "energy"]
    state = own.withColumn("own", F.lit(True)).unionByName(
        rows.withColumn("vector", zeros).withColumn("own", F.lit(False))
    ).withColumn("energy", F.lit(0.0).cast("float")).select(*columns)
    # with a single block the rounds follow each other in one task
    rounds, passes = (1, epochs) if blocks == 1 else (epochs * blocks, 1)
    for number in range(rounds):
        shift = number % blocks
        meeting = state.withColumn("key", F.when(F.col("own"), F.col("block")).otherwise(
            F.pmod(F.col("block") - shift, F.lit(blocks))
        ))
        state = cut_lineage(
            meeting.groupBy("key").cogroup(pairs.where(F.col("round") == shift).groupBy("key")).applyInArrow(
                _trainer(passes, rate, seed + number, dim), _STATE
            )
        )
    return state.where("own").select(F.col("id").alias("item_id"), "vector")
