"""User vectors, and how well item vectors follow the graph.

A user's vector is the plain mean of the vectors of the titles they liked,
computed with Spark ML's ``Summarizer`` aggregate, which combines partial means
per partition before the shuffle, so a user with very many likes is not
gathered into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize, ship_package
from marquee.sources.vector_store import VECTOR_DIM

#: vectors of a block, and pairs between two blocks, that a task holds
BLOCK_VECTORS, CELL_PAIRS = 50_000, 4_000_000
#: pairs whose vectors are looked up together
PAIRS_AT_ONCE = 20_000


def user_means(liked: DataFrame, item_vecs: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """``user_id, vector``: mean vector over each user's liked rows.

    ``liked`` has ``user_id, item_id`` (repeats count again); ``item_vecs``
    has ``id, vector``. Likes without a vector are skipped; a user none of
    whose likes has a vector gets ``dim`` zeros.
    """
    users = liked.select("user_id").distinct()
    joined = liked.join(item_vecs.withColumnRenamed("id", "item_id"), "item_id", "inner")
    means = joined.groupBy("user_id").agg(
        Summarizer.mean(array_to_vector("vector")).alias("_mean")
    ).select("user_id", vector_to_array("_mean", "float32").alias("vector"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return users.join(means, "user_id", "left").select(
        "user_id", F.coalesce(F.col("vector"), zeros).alias("vector")
    )


def history_means(events: DataFrame, item_vecs: DataFrame) -> DataFrame:
    """``id, vector``: mean vector of the titles in each user's events.

    ``events`` has ``user_id, item_id``; a repeated event counts again. Events
    without a vector are skipped, and users with no others get no row.
    """
    counts = events.groupBy("user_id", "item_id").agg(F.count("*").cast("double").alias("_n"))
    return counts.join(item_vecs.withColumnRenamed("id", "item_id"), "item_id").groupBy("user_id").agg(
        Summarizer.mean(array_to_vector("vector"), F.col("_n")).alias("_mean")
    ).select(F.col("user_id").alias("id"), vector_to_array("_mean", "float32").alias("vector"))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _cell_cosines(dim: int):
    def run(vectors: pa.Table, pairs: pa.Table) -> pa.Table:
        total = 0.0
        if pairs.num_rows:
            sides = []
            for side, name in ((True, "src"), (False, "dst")):
                rows = vectors.filter(pc.equal(vectors["left"], side)).sort_by("id")
                at = np.searchsorted(rows["id"].to_numpy(), pairs[name].to_numpy())
                sides.append((rows["v"].combine_chunks().flatten().to_numpy().reshape(-1, dim), at))
            (left, a), (right, b) = sides
            for start in range(0, len(a), PAIRS_AT_ONCE):
                part = slice(start, start + PAIRS_AT_ONCE)
                total += float(np.einsum("ij,ij->", left[a[part]], right[b[part]]))
        return pa.table({"n": pa.array([pairs.num_rows], pa.int64()), "total": pa.array([total], pa.float64())})

    return run


def _pair_cosines(unit: DataFrame, pairs: DataFrame, dim: int) -> DataFrame:
    """``n, total``: number and summed cosine of ``pairs``, in parts.

    Titles are dealt into blocks, and a task compares the pairs between two
    blocks. So a vector is sent once per block, not once per pair.
    """
    ship_package(unit.sparkSession)
    blocks = max(1, math.ceil(unit.count() / BLOCK_VECTORS), math.ceil(math.sqrt(pairs.count() / CELL_PAIRS)))
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    vectors = unit.select(block("id").alias("sb"), others.alias("db"), F.lit(True).alias("left"), "id", "v").unionByName(
        unit.select(others.alias("sb"), block("id").alias("db"), F.lit(False).alias("left"), "id", "v")
    )
    cells = pairs.select(block("src").alias("sb"), block("dst").alias("db"), "src", "dst")
    return vectors.groupBy("sb", "db").cogroup(cells.groupBy("sb", "db")).applyInArrow(
        _cell_cosines(dim), "n long, total double"
    )


def neighbour_cosines(item_vecs: DataFrame, edges: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One row: mean cosine over joined titles and over all pairs of titles.

    ``item_vecs`` has ``id, vector``; ``edges`` has each joined pair once as
    ``src, dst``. Vectors of zero length are left out. No pair of all pairs is
    formed: the squared length of the sum of unit vectors holds every cosine
    twice and each vector's with itself once.
    """
    unit = materialize(
        item_vecs.select("id", F.col("vector").cast("array<double>").alias("v"))
        .withColumn("norm", F.sqrt(_dot("v", "v"))).where("norm > 0")
        .select("id", F.zip_with("v", F.array_repeat("norm", F.size("v")), lambda x, norm: x / norm).alias("v")), "unit-vectors"
    )
    every = unit.agg(F.count("*").alias("n_items"), F.array(*(F.sum(F.col("v")[i]) for i in range(dim))).alias("total"))
    # ids alone are a small table, so that most edges without vectors go no further
    known = materialize(unit.select("id"), "vector-ids")
    joined = edges.select("src", "dst").join(known.withColumnRenamed("id", "src"), "src", "left_semi").join(
        known.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select("src", "dst")
    near = _pair_cosines(unit, joined, dim).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_edges"), (F.sum("total") / F.sum("n")).alias("edge_cosine")
    )
    n = F.col("n_items").cast("double")
    return every.crossJoin(near).select(
        "n_items", "n_edges", "edge_cosine",
        F.when(n > 1, (_dot("total", "total") - n) / (n * (n - 1))).alias("random_cosine"),
    )
