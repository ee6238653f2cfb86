"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted, one from target
text of known quality and one from all text. A document's log weight is the
log ratio of its probability under the two. Adding Gumbel noise to the log
weights and keeping the largest sums draws documents without replacement, in
proportion to their weights.

The models have a fixed number of n-gram buckets, whatever the corpus size;
counts cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import whole_text, word_hashes
from marquee.session import cut_lineage, ship_package

BUCKETS = 1 << 16
KEEP_SHARE = 0.75
SEED = 42
BROADCAST_IDS = 1_000_000
_BINS = 4096


def _buckets(text: str) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words."""
    hashes = word_hashes(text.encode().lower().split())
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    mixed = np.concatenate([hashes, pairs * np.uint64(0xC2B2AE3D27D4EB4F)])
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, target in zip(batch.column(0), batch.column(1).to_pylist()):
            found = np.bincount(_buckets(text.as_py()), minlength=BUCKETS)
            counts[0] += found
            if target:
                counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(counts[0][used]), pa.array(counts[1][used])],
        ["bucket", "n_raw", "n_target"],
    )


def fit_log_ratios(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log ratio of target to raw probability for every n-gram bucket.

    ``target_ids`` names the documents of the target text in its column
    ``doc_id``. One count per bucket comes to the driver.
    """
    ship_package(docs.sparkSession)
    good = target_ids.select(F.col("doc_id").alias("_good")).where("_good is not null").distinct()
    few = good.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    marked = docs.join(F.broadcast(good) if few else good, F.col(f"`{id_column}`") == F.col("_good"), "left")
    counts = marked.select(whole_text(text_column).alias("text"), F.col("_good").isNotNull().alias("target")).mapInArrow(
        _count, "bucket int, n_raw long, n_target long"
    ).groupBy("bucket").agg(F.sum("n_raw"), F.sum("n_target")).collect()
    totals = np.ones((2, BUCKETS))
    for bucket, raw, target in counts:
        totals[:, bucket] += raw, target
    shares = totals / totals.sum(axis=1, keepdims=True)
    return np.log(shares[1]) - np.log(shares[0])


def log_weights(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``log_weight`` of every row."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(shared.value[_buckets(t.as_py())].sum()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(weights, pa.float64())], ["doc_id", "text_key", "log_weight"]
            )

    text = whole_text(text_column)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text")).mapInArrow(
        weigh, "doc_id long, text_key long, log_weight double"
    )


def largest(rows: DataFrame, column: str, keep: int) -> DataFrame:
    """The ``keep`` rows with the largest values; ties at the limit all stay.

    Finds the limit by counting rows in ever narrower bins, so no rows are
    sorted or gathered. ``rows`` is read several times and should be saved.
    """
    value = F.col(column)
    low, high, total = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if keep >= total or total == 0:
        return rows.where(value.isNotNull())
    if keep <= 0:
        return rows.limit(0)
    above = 0
    while low < high:
        width = (high - low) / _BINS
        place = F.least(F.floor((value - low) / width), F.lit(_BINS - 1)).cast("int")
        bins = rows.where((value >= low) & (value <= high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        ).collect()
        for found in sorted(bins, reverse=True):
            if above + found.n >= keep:
                low, high = found.low, found.high
                break
            above += found.n
        if above + found.n == keep:
            break
    return rows.where(value >= low)


def resample(
    docs: DataFrame, target_ids: DataFrame, keep_share: float = KEEP_SHARE, seed: int = SEED,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draw ``keep_share`` of the documents, those like the target text first.

    Returns ``doc_id``, ``log_weight`` and ``draw``, the noisy weight, of the
    rows drawn. The noise depends on the seed, id and text only, so a repeated
    row is drawn whenever its copy is. Null and empty texts have log weight
    zero, and so has every text if there is no target.
    """
    weights = log_weights(docs, fit_log_ratios(docs, target_ids, id_column, text_column), id_column, text_column)
    even = (F.xxhash64(F.lit(seed), "doc_id", "text_key").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    drawn = cut_lineage(weights.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log(even))).alias("draw")))
    return largest(drawn, "draw", round(keep_share * drawn.count()))
