"""What each quality filter removes, for every order the filters could run in.

Five filters look at a text on its own or against the other texts:

- A: it has fewer than ``MIN_WORDS`` words;
- B: fewer than half of its words are distinct;
- C: more than three in a hundred of its characters are capitals A to Z;
- D: it holds one of the symbols ``#$%&*|``;
- E: a document with a smaller id has exactly the same text.

A document's failures do not depend on the order, so they are found once, as
a set of bits. The few combinations of bits that occur are counted per part of
the table, and everything about the 120 orders follows from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import whole_text
from marquee.session import ship_package

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")


def _own_failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    chars = len(text.decode())
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * chars) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def _judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails = [_own_failures(text.as_py()) for text in batch.column("text")]
        yield batch.drop_columns("text").append_column("fails", pa.array(fails, pa.int32()))


def find_failures(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """The filters that every document fails.

    Returns ``doc_id``, ``part``, ``fails`` (bit 0 for A to bit 4 for E) and
    ``n_docs``. Rows that agree in id, part and text are one row with their
    number in ``n_docs``; they are no copies of each other. A null text is
    empty, a null part is the empty string, and a null id is neither smaller
    nor larger than any other. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        whole_text(text_column).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    # one row per distinct text, combined before the shuffle, so a text with
    # countless copies meets one partner instead of all the others
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")).alias("first")
    copies = texts.alias("own").join(
        first, F.expr("own.hash = first.hash AND own.text = first.text AND first.first_id < own.doc_id"), "left_semi"
    )
    alone = texts.select("doc_id", "part", "hash", F.col("text").cast("binary").alias("text")).mapInArrow(
        _judge_texts, "doc_id long, part string, hash long, fails int"
    )
    return (
        alone.withColumn("n_docs", F.lit(1))
        .unionByName(copies.select("doc_id", "part", "hash", F.lit(_COPY).alias("fails"), F.lit(0).alias("n_docs")))
        .groupBy("doc_id", "part", "hash").agg(F.bit_or("fails").alias("fails"), F.sum("n_docs").alias("n_docs"))
        .drop("hash")
    )


def _steps() -> Column:
    """Every step of every order: its filter's bit and the bits before it."""
    out = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            out.append(F.struct(
                F.lit(order).alias("filter_order"), F.lit(step).alias("step"),
                F.lit(bit).alias("bit"), F.lit(before).alias("before"),
            ))
            before |= bit
    return F.array(*out)


def audit(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters interact, from the result of ``find_failures``.

    One row per part, order and step, with counts of the part's documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter, but removed before), ``unique_fails`` (failing this filter only),
    ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley``, what the filter removes summed
    over all orders. Documents without a label are neither good nor toxic; of
    several labels of an id, one that says so is enough. An empty table has no
    parts and gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad")
    )
    of = lambda mark: F.sum(F.col("n_docs") * F.coalesce(mark, F.lit(0)))
    combinations = failures.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("n_docs").alias("docs"), of("good").alias("good"), of("bad").alias("toxic")
    )
    # at most 32 combinations a part
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("seen"))
    bit, before = F.col("at.bit"), F.col("at.before")
    has = lambda row, bits: row["fails"].bitwiseAND(bits) != 0

    def total(chosen, value=lambda row: row["docs"]) -> Column:
        return F.aggregate(F.filter("seen", chosen), F.lit(0).cast("long"), lambda s, row: s + value(row))

    here = lambda row: has(row, bit) & ~has(row, before)
    # a document failing k filters falls to each of them in the same share of the orders
    share = lambda row: (row["docs"] * factorial(len(FILTERS)) / F.bit_count(row["fails"])).cast("long")
    return parts.select("part", "seen", F.explode(_steps()).alias("at")).select(
        "part", "at.filter_order", "at.step",
        total(lambda row: ~has(row, bit.bitwiseOR(before))).alias("kept"),
        total(here).alias("removed"),
        total(lambda row: has(row, bit) & has(row, before)).alias("redundant"),
        total(lambda row: row["fails"] == bit).alias("unique_fails"),
        total(here, lambda row: row["good"]).alias("good_lost"),
        total(here, lambda row: row["toxic"]).alias("toxic_lost"),
        total(lambda row: has(row, bit), share).alias("shapley"),
    )
