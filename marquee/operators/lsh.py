"""Random-hyperplane codes and exhaustive nearest-neighbour search.

Signatures: bit ``b`` of a vector's code is 1 when the vector's dot product
with hyperplane ``b`` is >= 0 (Charikar, 2002). Hyperplane entries are +1/-1
from the seeded hash, so every run and every executor sees the same planes.
Codes are 256 bits stored as 8 longs of 32 bits.

Search is exhaustive, as the service's code index is: every query is compared
with every indexed code. Spark splits the work into a grid of query buckets x
index blocks (``cogroup``), each cell small enough for one task; numpy scores
a cell with dot products, of vectors or of codes as +1/-1, and keeps only each
query's top k, so no pair is ever emitted as a row. Cells' top-k
lists are merged with a window bounded by (index blocks x k) rows per query.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.functions.hashing import DEFAULT_SEED, seeded_hash_value
from marquee.session import materialize, ship_package

CODE_BITS = 256
WORD_BITS = 32
NEIGHBOURS = 20

# grid sizing: at most this many queries per bucket and codes per block
QUERIES_PER_BUCKET = 20_000
INDEX_PER_BLOCK = 200_000
# vectors take sixteen times the room of codes, and as doubles twice that
VECTORS_PER_BLOCK = 40_000
# scores that a task holds at once, and the share of them that bounds the best
SCORES_AT_ONCE, BOUND_STRIDE = 4_000_000, 16
# queries and codes whose signs are multiplied at once
QUERIES_AT_ONCE, CODES_AT_ONCE = 1024, 4096
# below this many queries per bucket, extra buckets only add overhead
MIN_QUERIES_PER_BUCKET = 64


@functools.lru_cache(maxsize=8)
def hyperplanes(dim: int, bits: int = CODE_BITS, seed: int = DEFAULT_SEED) -> np.ndarray:
    """``bits x dim`` matrix of +1/-1: +1 where ``h('lsh', b, d)`` is even."""
    planes = np.empty((bits, dim), dtype=np.float64)
    for b in range(bits):
        for d in range(dim):
            planes[b, d] = 1.0 if seeded_hash_value("lsh", b, d, seed=seed) % 2 == 0 else -1.0
    return planes


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """``n x B`` 0/1 matrix -> ``n x B/32`` words, bit ``b`` worth ``2^(b mod 32)``."""
    n, total = bits.shape
    weights = (np.int64(1) << np.arange(WORD_BITS, dtype=np.int64))
    return bits.reshape(n, total // WORD_BITS, WORD_BITS).astype(np.int64) @ weights


def code_vectors(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Sign-of-projection codes for an ``n x dim`` matrix, packed in words."""
    if len(vectors) == 0:
        return np.zeros((0, planes.shape[0] // WORD_BITS), dtype=np.int64)
    proj = vectors.astype(np.float64) @ planes.T
    return _pack_bits((proj >= 0).astype(np.int64))


def signatures(emb: DataFrame, dim: int = 128, bits: int = CODE_BITS, seed: int = DEFAULT_SEED,
               id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """``id, sig``: the code of every non-null vector, one Arrow batch at a time."""
    planes = hyperplanes(dim, bits, seed)
    ship_package(emb.sparkSession)

    @pandas_udf("array<bigint>")
    def encode(vectors: pd.Series) -> pd.Series:
        mat = np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, dim))
        return pd.Series(list(code_vectors(mat, planes)))

    rows = emb.where(F.col(vector_col).isNotNull())
    return rows.select(F.col(id_col).alias("id"), encode(F.col(vector_col)).alias("sig"))


def _grid(queries: DataFrame, index: DataFrame, per_block: int) -> tuple[int, int]:
    """Grid size from the two row counts; inputs should be materialized."""
    nq = queries.count()
    ni = index.count()
    parallel = queries.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(nq / QUERIES_PER_BUCKET), min(2 * parallel, math.ceil(nq / MIN_QUERIES_PER_BUCKET)), 1)
    blocks = max(1, math.ceil(ni / per_block))
    return buckets, blocks


def _spread(queries: DataFrame, index: DataFrame, buckets: int, blocks: int):
    # both keys are ints on both sides, so the two sides hash alike
    q = queries.withColumn("_qb", F.pmod(F.xxhash64("qid"), F.lit(buckets)).cast("int"))
    q = q.withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    i = index.withColumn("_ib", F.pmod(F.xxhash64("nid"), F.lit(blocks)).cast("int"))
    i = i.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return q.groupBy("_qb", "_ib"), i.groupBy("_qb", "_ib")


def _merge(cells: DataFrame, blocks: int, k: int) -> DataFrame:
    if blocks == 1:
        return cells
    w = Window.partitionBy("qid").orderBy("score", "nid")
    ranked = cells.withColumn("pos", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pos") <= k)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _words64(sigs: pa.ChunkedArray) -> np.ndarray:
    words = _matrix(sigs).astype(np.uint64)
    return words[:, 0::2] | (words[:, 1::2] << np.uint64(32))


def _best(scores: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and column of each row's ``take`` smallest scores, ties by column.

    The ``take``-th smallest of a part of the row is never below that of the
    whole row, so only scores up to it need sorting.
    """
    part = scores[:, ::BOUND_STRIDE] if scores.shape[1] >= BOUND_STRIDE * take else scores
    bound = np.partition(part, take - 1, axis=1)[:, take - 1:take]
    row, col = np.nonzero(scores <= bound)
    order = np.lexsort((col, scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(scores)))[row]
    kept = place < take
    return row[kept], place[kept], col[kept]


def _by_rows(asked: np.ndarray, index: np.ndarray, take: int, score):
    """Compare some queries at a time with the whole index."""
    rows = max(1, SCORES_AT_ONCE // len(index))
    for start in range(0, len(asked), rows):
        scores = score(asked[start:start + rows], index)
        row, place, col = _best(scores, take)
        yield start + row, place, col, scores[row, col]


def _merged(found: list[tuple], take: int) -> tuple[np.ndarray, ...]:
    """Row, place, column and score of each row's ``take`` best finds."""
    row, col, value = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((col, value, row))
    row, col, value = row[order], col[order], value[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < take
    return row[kept], place[kept], col[kept], value[kept]


def _by_parts(asked: np.ndarray, index: np.ndarray, take: int, score):
    """Compare all codes asked for with one part of the index after another.

    The product of two codes' signs is their bits less twice their distance, so
    matrix products find all distances. Once a query has ``take`` codes, only
    nearer ones are looked at, as at equal distance earlier codes stay.
    """
    groups = [_signs(asked[start:start + QUERIES_AT_ONCE]) * np.float32(-0.5) for start in range(0, len(asked), QUERIES_AT_ONCE)]
    found, bounds = [[] for _ in groups], [np.float32(np.inf)] * len(groups)
    for first in range(0, len(index), CODES_AT_ONCE):
        part = _signs(index[first:first + CODES_AT_ONCE])
        for group, queries in enumerate(groups):
            scores = score(queries, part)
            if first:
                row, col = np.divmod(np.flatnonzero(scores < bounds[group]), len(part))
            else:
                row, _, col = _best(scores, min(take, len(part)))
            held = found[group]
            held.append((row, first + col, scores[row, col]))
            if not first or sum(len(rows) for rows, _, _ in held) > 2 * take * len(queries):
                row, _, col, value = _merged(held, take)
                found[group] = [(row, col, value)]
                if len(row) == take * len(queries):
                    bounds[group] = value[take - 1::take, None]
    for group, held in enumerate(found):
        row, place, col, value = _merged(held, take)
        yield group * QUERIES_AT_ONCE + row, place, col, value + index.shape[1] * 32


def _cell(k: int, prepare, score, kind: pa.DataType, search=_by_rows):
    """Search one block of the index for one bucket of queries.

    ``prepare`` turns a column into a matrix; ``score`` compares rows of the
    queries' matrix with rows of the index's, smaller being nearer.
    """
    def run(q: pa.Table, idx: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        if q.num_rows and idx.num_rows:
            idx = idx.select(["nid", "n_value"]).sort_by("nid")
            ids, qids = idx["nid"].to_numpy(), q["qid"].to_numpy()
            index, asked = prepare(idx["n_value"]), prepare(q["q_value"])
            for row, place, col, value in search(asked, index, min(k, len(ids)), score):
                found.append((qids[row], (place + 1).astype(np.int32), ids[col], value))
        qid, pos, nid, value = (np.concatenate(part) for part in zip(*found))
        return pa.table({"qid": qid, "pos": pos, "nid": nid, "score": pa.array(value).cast(kind)})

    return run


def _signs(words: np.ndarray) -> np.ndarray:
    """The bits of codes as +1/-1."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _products(asked: np.ndarray, index: np.ndarray) -> np.ndarray:
    return asked @ index.T


def hamming_top_k(queries: DataFrame, index: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each ``qid, sig`` query, the ``k`` nearest ``nid, sig`` codes.

    Returns ``qid, pos, nid, distance``: Hamming distance ascending, ties by
    smaller ``nid``; the whole index is searched.
    """
    ship_package(queries.sparkSession)
    # both sides are counted, then read by the search: save them once
    queries = materialize(queries.select("qid", "sig"), "code-queries")
    index = materialize(index.select("nid", "sig"), "code-index")
    buckets, blocks = _grid(queries, index, INDEX_PER_BLOCK)
    qg, ig = _spread(
        queries.select(F.col("qid").alias("qid"), F.col("sig").alias("q_value")),
        index.select(F.col("nid").alias("nid"), F.col("sig").alias("n_value")),
        buckets,
        blocks,
    )
    cells = qg.cogroup(ig).applyInArrow(
        _cell(k, _words64, _products, pa.int32(), _by_parts), "qid long, pos int, nid long, score int"
    )
    best = _merge(cells, blocks, k)
    return best.select("qid", "pos", "nid", F.col("score").alias("distance"))


def _unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = _matrix(vectors).astype(np.float64)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows


def _opposite_cosine(asked: np.ndarray, index: np.ndarray) -> np.ndarray:
    return -asked @ index.T


def cosine_top_k(queries: DataFrame, index: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each ``qid, vector`` query, the ``k`` ``nid, vector`` rows of
    largest cosine similarity, computed in double; ties by smaller ``nid``.

    Zero-norm vectors must be removed by the caller.
    """
    ship_package(queries.sparkSession)
    queries = materialize(queries.select("qid", "vector"), "vector-queries")
    index = materialize(index.select("nid", "vector"), "vector-index")
    buckets, blocks = _grid(queries, index, VECTORS_PER_BLOCK)
    qg, ig = _spread(
        queries.select(F.col("qid").alias("qid"), F.col("vector").alias("q_value")),
        index.select(F.col("nid").alias("nid"), F.col("vector").alias("n_value")),
        buckets,
        blocks,
    )
    cells = qg.cogroup(ig).applyInArrow(
        _cell(k, _unit_rows, _opposite_cosine, pa.float64()), "qid long, pos int, nid long, score double"
    )
    best = _merge(cells, blocks, k)
    return best.select("qid", "pos", "nid", (F.lit(0.0) - F.col("score")).alias("cosine"))
