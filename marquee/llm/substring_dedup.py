"""Removal of passages that an earlier document already holds.

A passage is any window of ``width`` consecutive words. Each window has a
Rabin-Karp hash; Spark counts them, and the repeated windows of a text merge
into maximal intervals of words to remove.

Most windows occur once, and shuffling them all would be wasted work. So
every window is also given an anchor, the smallest hash of the shorter word
runs inside it. Equal windows have equal anchors, so a window whose anchor no
other text has cannot repeat; the others, and only they, are counted. Exact
copies of a whole text are settled by the text's own hash. Neither step
changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import RollingHash, whole_text, word_hashes
from marquee.session import ship_package

WINDOW_WORDS = 50
_FIRST_BASE, _SECOND_BASE, _ANCHOR_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
_TEXT_KEY = ["doc_id", "key", "key2"]


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return out if span == width else np.minimum(out[:len(out) - (width - span)], out[width - span:])


class _Windows:
    """Hashes and anchors of all windows of one text."""

    def __init__(self, width: int):
        inner = max(1, width // 3)
        self.width, self.span = width, width - inner + 1
        self.inner = RollingHash(inner, _ANCHOR_BASE)
        self.first, self.second = RollingHash(width, _FIRST_BASE), RollingHash(width, _SECOND_BASE)

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        if len(hashes) < self.width:
            return np.empty(0, np.int64)
        return _running_min(self.inner(hashes), self.span).view(np.int64)


def _anchor_rows(width: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(width)
        for batch in batches:
            found = [np.unique(windows.anchors(word_hashes(t.as_py().encode().split()))) for t in batch.column(2)]
            sizes = [len(f) for f in found]
            keys = [np.repeat(batch.column(i).to_numpy(zero_copy_only=False), sizes) for i in range(2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*found, np.empty(0, np.int64)])), *map(pa.array, keys)],
                ["anchor", "key", "key2"],
            )

    return anchors


def _window_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(width)
        names = ["window", "window2", *_TEXT_KEY, "start"]
        for batch in batches:
            columns = [batch.column(n) for n in (*_TEXT_KEY, "text", "anchors")]
            for *key, text, wanted in zip(*columns):
                if not wanted.is_valid:
                    continue
                hashes = word_hashes(text.as_py().encode().split())
                starts = np.flatnonzero(np.isin(windows.anchors(hashes), wanted.values.to_numpy()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(windows.first(hashes)[starts].view(np.int64)),
                    pa.array((windows.second(hashes)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    *(pa.repeat(k, len(starts)) for k in key),
                    pa.array(starts.astype(np.int32)),
                ], names)

    return rows


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
            for text, copy, starts in zip(*(batch.column(n) for n in ("text", "copy", "starts"))):
                words = text.as_py().encode().split()
                n = len(words)
                removed = np.full(n, bool(copy.as_py()) and n >= width)
                if starts.is_valid:
                    change = np.zeros(n + 1, np.int64)
                    first = starts.values.to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + width, -1)
                    removed |= np.cumsum(change[:-1]) > 0
                out["n_words"].append(n)
                out["n_removed"].append(int(removed.sum()))
                out["kept"].append(b" ".join(w for w, r in zip(words, removed.tolist()) if not r).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})

    return cut


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a window that a smaller id already has.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left joined by single spaces. Windows are judged on
    the input, not on what is left of it, and never span two documents. Texts
    shorter than a window are kept whole, a null text counts as empty, and a
    row with a null id is kept whole and never counts as an earlier document.
    Rows with equal ids are no earlier than one another.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text")
    ).withColumns({"key": F.xxhash64("text"), "key2": F.hash("text")})
    named = texts.where("doc_id is not null")
    ids = named.select(*_TEXT_KEY)
    first = ids.groupBy("key", "key2").agg(F.min("doc_id").alias("first_id"))

    anchors = named.select("key", "key2", "text").mapInArrow(
        _anchor_rows(width), "anchor long, key long, key2 int"
    )
    shared = anchors.groupBy("anchor").agg(
        F.min(F.struct("key", "key2")).alias("low"), F.max(F.struct("key", "key2")).alias("high")
    ).where("low <> high").select("anchor")
    wanted = (
        anchors.join(shared, "anchor").groupBy("key", "key2").agg(F.collect_set("anchor").alias("anchors"))
        .join(first, ["key", "key2"]).withColumnRenamed("first_id", "doc_id")
    )
    windows = texts.join(wanted, _TEXT_KEY, "left").mapInArrow(
        _window_rows(width), "window long, window2 int, doc_id long, key long, key2 int, start int"
    )
    holders = windows.groupBy("window", "window2").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    ).where("first_id < last_id").drop("last_id")
    repeated = (
        windows.join(holders, ["window", "window2"]).where("doc_id > first_id")
        .groupBy(*_TEXT_KEY).agg(F.collect_set("start").alias("starts")).withColumn("copy", F.lit(False))
    )
    copies = ids.join(first, ["key", "key2"]).where("doc_id > first_id").select(*_TEXT_KEY).distinct()
    decided = repeated.unionByName(copies.select("*", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy")))
    return texts.join(decided, _TEXT_KEY, "left").mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, kept string"
    )
