"""SimHash near-duplicate groups by values that lie between fingerprints.

Two fingerprints within ``max_bits`` differing bits always have a value
between them that is at most half that far from both. So every distinct
fingerprint enumerates the small Hamming ball around it (with two bits
allowed: each of the 64 bits flipped), and looks up each value in one table of
all balls. Fingerprints that meet there are linked to the
smallest one that is near enough, and the complete distance is checked.

Keys are whole 64-bit values, not segments, so a value is shared by at most as
many fingerprints as a ball holds, however many near copies there are, and no
group is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.components import connected_components
from marquee.llm.words import give_back_memory, packed, unpacked, whole_text
from marquee.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words than a shingle gives one
    shingle of all its words; a text without words has fingerprint zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py().encode(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text")
    ).mapInArrow(compute, "doc_id long, fingerprint long")


def _ball(bits: int) -> list[int]:
    """All 64-bit masks with at most ``bits`` bits set, as signed integers."""
    masks = [sum(1 << b for b in some) for n in range(bits + 1) for some in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits``.

    Not every such pair is listed, but each is connected through listed ones,
    and every listed link is within the limit.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    near = len(_ball(max_bits // 2))
    masks = F.array(*map(F.lit, _ball(max_bits - max_bits // 2)))
    # a meeting value links two fingerprints if it is near at least one of them
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("place", "mask")).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
        F.when(F.col("place") < near, F.col("fingerprint")).alias("near"),
    )
    centre = F.min("near").over(Window.partitionBy("value"))
    return (
        keyed.select(F.col("fingerprint").alias("a"), centre.alias("b"))
        .where("a <> b").where(F.expr("bit_count(a ^ b)") <= max_bits).distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The near-duplicate group of every row.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed 64-bit
    integer), ``component_id``, the smallest id in its group, and ``group``,
    the smallest fingerprint there, which names the group even if all its ids
    are null or an id occurs in several groups. A null text counts as empty;
    empty texts have fingerprint zero and are grouped like any others.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = cut_lineage(
        classes.join(
            connected_components(links(classes.select("fingerprint"), max_bits))
            .withColumnRenamed("node", "fingerprint"),
            "fingerprint", "left",
        ).select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    )
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "group").join(names, "group"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "group"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group.

    The row with the smallest id stays (null ids last; among equal ids the
    smallest fingerprint, then any one of the rows, which are near copies).
    All columns are returned unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_column, text_column)
    best = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")).alias("best")
    )
    # without nulls, so that the join and the last step need only one shuffle of the texts
    key = ["no_id", "id", "fingerprint"]
    best = best.select("best.no_id", F.coalesce("best.doc_id", F.lit(0)).alias("id"), "best.fingerprint").distinct()
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_column)

    def add_print(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(at)
            values = [fingerprint(str(t.as_py() or "").encode(), shingle_words) for t in texts]
            prints = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["row", "fingerprint"])
        give_back_memory()

    rows = docs.select(packed(docs))
    marked = rows.mapInArrow(add_print, StructType([*rows.schema, StructField("fingerprint", LongType())]))
    own_id = F.col(f"row.`{id_column}`").cast("long")
    return (
        marked.select("row", own_id.isNull().alias("no_id"), F.coalesce(own_id, F.lit(0)).alias("id"), "fingerprint")
        .join(best, key, "left_semi").dropDuplicates(key).select(*unpacked(docs))
    )
