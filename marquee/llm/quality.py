"""Quality rules: fixed limits, then robust outliers within each source.

Every text gives a vector of transformed statistics. For each language and
source, minimum-covariance-determinant (MCD) estimates describe the bulk of
its texts: from a robust start, each step keeps the three quarters of the rows
nearest to the current estimate and takes the mean and covariance of those.
Texts too far from the bulk, by Mahalanobis distance, are rejected. Copies of a
text count once, so that a text copied often does not pass for the bulk. Length alone rejects no text that
has ``MIN_WORDS``; the other statistics are taken per word.

Steps run as Spark aggregates over all rows and all groups at once. What is
gathered is one small record per group, never the rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.words import RollingHash, give_back_memory, packed, unpacked, word_hashes
from marquee.session import cut_lineage, ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BULK = 0.75
STEPS = 6
CONFIDENCE = 0.999999
MIN_GROUP_ROWS = 100
BROADCAST_GROUPS = 50_000

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Least standard deviation of each vector entry, so that a statistic that is
#: zero for nearly all texts of a source does not reject small values.
FLOORS = [0.05, 0.5, 1.0, 1.0]
#: Least spread of a source's bulk, as a share of a normal distribution's, so
#: that a source of nearly equal texts does not undo ``FLOORS``.
LEAST_SPREAD = 0.5
SIZE = len(FLOORS)
_PAIRS = [(i, j) for i in range(SIZE) for j in range(i + 1)]
_BINS_PER_UNIT = 64


def text_statistics(text: str, trigrams: RollingHash) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    data = text.encode()
    words = data.split()
    seen: set[bytes] = set()
    lines = 0
    for line in data.split(b"\n"):
        if line.strip():
            lines += line in seen
            seen.add(line)
    repeated = 0
    if len(words) > 3:
        _, place, counts = np.unique(trigrams(word_hashes(words)), return_inverse=True, return_counts=True)
        again = counts[place] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(again)] |= again
        repeated = int(covered.sum())
    return (
        len(words), len(text) - sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
        sum(data.count(s) for s in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")), lines, repeated,
    )


def _with_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """``row`` with all columns of ``docs``, and ``stats`` with ``STATISTICS``."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_column)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = RollingHash(3, 0x9E3779B97F4A7C15)
        kind = pa.struct([(s, pa.int64()) for s in STATISTICS])
        for batch in batches:
            texts = batch.column(0).field(at)
            rows = [dict(zip(STATISTICS, text_statistics(t.as_py() or "", trigrams))) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["row", "stats"])
        give_back_memory()

    rows = docs.select(packed(docs))
    stats = StructType([StructField(s, LongType()) for s in STATISTICS])
    return rows.mapInArrow(add, StructType([*rows.schema, StructField("stats", stats)]))


def _vector(stats: str = "stats") -> list[Column]:
    """Characters per word and counts as shares of the words, on a log scale."""
    n = F.greatest(F.col(f"{stats}.n_words"), F.lit(1))
    share = lambda name: F.log1p(100.0 * F.col(f"{stats}.{name}") / n)
    return [
        F.log1p(F.col(f"{stats}.word_chars") / n),
        share("n_symbols"), share("n_dup_lines"), share("n_repeat_words"),
    ]


def _failed(stats: str = "stats") -> Column:
    n = F.col(f"{stats}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def _distance(vector: list[Column]) -> Column:
    """Squared Mahalanobis distance under the joined ``centre`` and ``inverse``."""
    off = [x - F.col("centre")[i] for i, x in enumerate(vector)]
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col("inverse")[k] for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _with_group(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Join per-group records; a table of few groups goes to every task."""
    few = groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, key)


def _quantile(binned: DataFrame, share: float) -> DataFrame:
    """Per group, the first bin that reaches ``share`` of its rows."""
    bins = binned.groupBy("group", "bin").count()
    upto = Window.partitionBy("group").orderBy("bin")
    total = F.sum("count").over(Window.partitionBy("group"))
    return (
        bins.select("group", "bin", F.sum("count").over(upto).alias("upto"), total.alias("total"))
        .where(F.col("upto") >= share * F.col("total")).groupBy("group").agg(F.min("bin").alias("limit"))
    )


def _bin(distance: Column) -> Column:
    return F.floor(F.log(distance + F.lit(1e-9)) * _BINS_PER_UNIT)


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and inverse covariance of each group from its sums."""
    for batch in batches:
        out: dict[str, list] = {"group": [], "centre": [], "inverse": []}
        for row in batch.to_pylist():
            centre = np.array(row["sums"]) / row["n"]
            spread = np.zeros((SIZE, SIZE))
            for product, (i, j) in zip(row["products"], _PAIRS):
                spread[i, j] = spread[j, i] = product / row["n"] - centre[i] * centre[j]
            inverse = np.linalg.inv(spread + np.diag(np.square(FLOORS)))
            out["group"].append(row["group"])
            out["centre"].append(centre.tolist())
            out["inverse"].append([float(inverse[i, j]) for i, j in _PAIRS])
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("group", pa.string()), ("centre", pa.list_(pa.float64())), ("inverse", pa.list_(pa.float64())),
        ]))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance per group of the rows given."""
    x = [F.col("x")[i] for i in range(SIZE)]
    return rows.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*map(F.sum, x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in _PAIRS)).alias("products"),
    ).mapInArrow(_invert, "group string, centre array<double>, inverse array<double>")


def _chi_square(share: float, size: int = SIZE) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's formula)."""
    part = 2 / (9 * size)
    return size * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def fit_outlier_limits(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """MCD estimates for every language and source.

    ``rows`` holds ``lang``, ``source``, ``stats`` and ``text_key``, which is
    equal for equal texts; only distinct texts that pass the fixed limits are
    used. Languages' sources with under
    ``MIN_GROUP_ROWS`` rows are pooled by language, and what is then still
    too small is pooled altogether. Null is a language or source of its own.
    Returns ``lang``, ``source``, ``centre``, ``inverse`` and ``scale``, which
    makes the bulk's distances those of a normal distribution.
    """
    rows = cut_lineage(rows.where(~_failed()).select(
        F.to_json(F.struct("lang")).alias("lang"), F.to_json(F.struct("lang", "source")).alias("source"),
        "text_key", F.array(*_vector()).alias("x"),
    ).distinct())
    sizes = rows.groupBy("lang", "source").count()
    small = F.col("count") < MIN_GROUP_ROWS
    pooled = sizes.where(small).groupBy("lang").agg(F.sum("count").alias("pool"))
    member = cut_lineage(sizes.join(pooled, "lang", "left").select(
        "lang", "source",
        F.when(~small, F.concat(F.lit("source"), "source"))
        .when(F.col("pool") >= MIN_GROUP_ROWS, F.concat(F.lit("lang"), "lang"))
        .otherwise("all").alias("group"),
    ))
    rows = _with_group(rows, member, ["lang", "source"]).select("group", "x")
    middle = [F.percentile_approx(F.col("x")[i], 0.5, 10_000) for i in range(SIZE)]
    start = [1 / (2 * f) ** 2 if i == j else 0.0 for i, f in enumerate(FLOORS) for j in range(i + 1)]
    model = cut_lineage(rows.groupBy("group").agg(
        F.array(*middle).alias("centre"), F.array(*map(F.lit, start)).alias("inverse")
    ))
    x = [F.col("x")[i] for i in range(SIZE)]
    for _ in range(steps):
        measured = _with_group(rows, model, ["group"]).select("group", "x", _bin(_distance(x)).alias("bin"))
        bulk = _with_group(measured, cut_lineage(_quantile(measured, BULK)), ["group"]).where("bin <= limit")
        model = cut_lineage(_estimate(bulk))
    measured = _with_group(rows, model, ["group"]).select("group", _bin(_distance(x)).alias("bin"))
    normal = _chi_square(BULK)
    scale = normal / F.greatest(F.exp((F.col("limit") + 1) / _BINS_PER_UNIT), F.lit(LEAST_SPREAD * normal))
    scales = _quantile(measured, BULK).select("group", scale.alias("scale"))
    return cut_lineage(member.join(model, "group").join(scales, "group").drop("group"))


def judge(docs: DataFrame, text_column: str = "text", confidence: float = CONFIDENCE) -> DataFrame:
    """``docs`` with ``_stats``, ``_failed`` (fixed limits) and ``_kept``, which
    replace columns of these names.

    ``docs`` needs columns ``lang`` and ``source``. A null text counts as
    empty and fails for want of words. A text passes if it passes the fixed
    limits and lies within the distance that a normally distributed text
    would exceed with probability ``1 - confidence``.
    """
    marked = _with_statistics(docs, text_column)
    lang, source = F.col("row.lang").alias("lang"), F.col("row.source").alias("source")
    limits = fit_outlier_limits(
        marked.select(lang, source, "stats", F.xxhash64(F.col(f"row.`{text_column}`")).alias("text_key"))
    ).select(F.col("source").alias("group"), "centre", "inverse", "scale")
    few = limits.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    near = _distance(_vector()) * F.col("scale") <= _chi_square(confidence)
    return marked.withColumn("group", F.to_json(F.struct(lang, source))).join(
        F.broadcast(limits) if few else limits, "group", "left"
    ).select(
        *unpacked(docs, "_stats", "_failed", "_kept"), F.col("stats").alias("_stats"), _failed().alias("_failed"),
        (~_failed() & F.coalesce(near, F.lit(False))).alias("_kept"),
    )
