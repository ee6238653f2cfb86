"""Finds benchmark passages inside documents, with DataFrame functions only.

A passage matches a benchmark item if the weighted similarity of their
five-word shingles is at least 0.8. The search narrows in three exact steps:

1. *Windows.* A window that similar to an item holds at least one of any
   fifth-plus-one of the item's shingles. Those few anchors are looked up at
   every position of every text; each hit places one item-sized window.
2. *Fingerprints.* Windows and items get SimHash fingerprints, cut into four
   16-bit blocks. If at most 15 bits differ, at most three differ in some
   block, so items are listed under every value that near to each block, and
   windows look up their own blocks.
3. *Similarity.* The shingles of each remaining pair are compared exactly.

Words are runs of letters and digits, lower-cased, so punctuation and case
do not hide a passage. Texts never move: only anchors, hits and the words of
placed windows do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import packed, unpacked, whole_text
from marquee.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
BROADCAST_ANCHORS = 1_000_000


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(whole_text(text_column)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE_WORDS)))


def _shingles(words: Column) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: _shingle(words, i))
    ).otherwise(F.array().cast("array<bigint>"))


def _fingerprint(shingles: Column) -> Column:
    """The bits set in more than half of the shingles."""
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.call_function("getbit", h, b) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b).cast("long"))
    )


def _blocks(fingerprint: Column) -> Column:
    return F.array(*(
        F.shiftrightunsigned(fingerprint, BLOCK_BITS * b).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for b in range(BLOCKS)
    ))


def _similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, repeats counted."""
    times = lambda shingles, x: F.size(F.filter(shingles, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return (
        benchmark.select(F.col(id_column).alias("item_id"), _words(text_column).alias("item_words"))
        .where(F.size("item_words") >= SHINGLE_WORDS)
        .select("item_id", F.size("item_words").alias("size"), _shingles(F.col("item_words")).alias("item_shingles"))
        .withColumn("item_print", _fingerprint(F.col("item_shingles")))
    )


def _anchors(items: DataFrame) -> DataFrame:
    """Evenly spread shingles of every item, one more than may be missing."""
    total = F.size("item_shingles")
    number = F.floor(total * (1 - SIMILARITY) + 1e-9).cast("int") + 1
    places = F.transform(F.sequence(F.lit(0), number - 1), lambda k: F.floor(k * total / number).cast("int"))
    return items.select("size", "item_shingles", F.explode(places).alias("offset")).select(
        F.get("item_shingles", "offset").alias("anchor"), "offset", "size"
    ).distinct()


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, with the place it was found.

    Returns ``doc_id``, ``item_id``, ``start`` (the first word of the best
    window), ``n_words``, ``similarity`` and ``text_key``, a hash of the text
    that tells rows of equal id apart. Items with under five words have no
    shingle and match nothing, and neither do null or empty texts. Rows with
    null ids are reported with a null id.
    """
    items = cut_lineage(_items(benchmark, item_id_column, item_text_column))
    anchors = _anchors(items)
    few = anchors.limit(BROADCAST_ANCHORS + 1).count() <= BROADCAST_ANCHORS
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(whole_text(text_column)).alias("text_key"),
        _words(text_column).alias("words"),
    )
    places = texts.select("*", F.posexplode_outer("words").alias("at", "word")).where(
        F.col("at") <= F.size("words") - SHINGLE_WORDS
    ).withColumn("anchor", _shingle(F.col("words"), F.col("at")))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    window = F.slice("words", start + 1, F.col("at") - F.col("offset") + F.col("size") - start)
    windows = cut_lineage(places.join(F.broadcast(anchors) if few else anchors, "anchor").select(
        "doc_id", "text_key", start.alias("start"), "size", F.array_join(window, " ").alias("window")
    ).distinct())

    prints = cut_lineage(
        windows.select("size", "window").distinct()
        .withColumn("shingles", _shingles(F.split("window", " ")))
        .withColumn("fingerprint", _fingerprint(F.col("shingles")))
    )
    near = F.array(*(F.lit(m) for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS))
    listed = (
        items.select("item_id", "size", "item_print", F.posexplode(_blocks(F.col("item_print"))).alias("block", "value"))
        .select("item_id", "size", "item_print", "block", "value", F.explode(near).alias("mask"))
        .select("item_id", "size", "item_print", "block", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    )
    candidates = (
        prints.select("size", "window", "shingles", "fingerprint", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "value"))
        .join(listed, ["size", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("size", "window", "shingles", "item_id").distinct()
    )
    matches = (
        candidates.join(items, ["item_id", "size"])
        .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= SIMILARITY)
        .select("size", "window", "item_id", "similarity")
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("earliest"), "size"))
    return windows.join(matches, ["size", "window"]).groupBy("doc_id", "text_key", "item_id").agg(
        best.alias("best")
    ).select(
        "doc_id", "item_id", (-F.col("best.earliest")).alias("start"), F.col("best.size").alias("n_words"),
        "best.similarity", "text_key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    found = cut_lineage(find_benchmark_passages(docs, benchmark, id_column, text_column).select(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text_key"
    ).distinct())
    few = found.count() <= BROADCAST_ANCHORS
    own_id = F.col(f"`{id_column}`").cast("string")
    return docs.select(
        packed(docs), own_id.isNull().alias("no_id"), F.coalesce(own_id, F.lit("")).alias("id"),
        F.xxhash64(whole_text(text_column)).alias("text_key"),
    ).join(F.broadcast(found) if few else found, ["no_id", "id", "text_key"], "left_anti").select(*unpacked(docs))
